"""Find benchmark passages in a corpus through a positional inverted index, with built-in functions only.

The index is a stored table of postings (term, document, position). A phrase is looked up by moving
each of its terms' postings back by the term's place in the phrase and intersecting the results,
starting from the rarest term. So the long lists of common words only ever meet the few documents in
which two rare terms already stand at the right distance.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, coalesce_zero
from touchline.llm.corpus import prepare_documents
from touchline.llm.expressions import alphanumeric_words, ascii_lower
from touchline.llm.spans import merged_spans
from touchline.operators.skew import broadcast_if_small
from touchline.storage import CheckpointFn, saved, scratch_tables

# Postings meet within blocks of positions, so a word that fills a long document is no large join key.
_BLOCK_BITS = 5


@dataclass(frozen=True)
class PositionalIndex:
    """Where the words of a vocabulary stand in a corpus.

    ``terms`` holds each ``word`` that occurs, its number ``term`` and its ``frequency``. ``postings``
    holds ``term``, ``doc_id`` and ``position``. A document's last word is always posted, with a null
    term if it is outside the vocabulary, and a document without words has a null position.
    """

    terms: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, vocabulary: DataFrame, save: CheckpointFn = saved
    ) -> "PositionalIndex":
        """Store the postings of every ``word`` of ``vocabulary`` over all documents."""
        numbered = save(
            vocabulary.select("word")
            .distinct()
            .withColumn("term", F.monotonically_increasing_id())
        )
        split = prepare_documents(documents).select(
            "doc_id", alphanumeric_words(F.col("text")).alias("words")
        )
        tokens = (
            split.select("doc_id", "words", (F.size("words") - 1).alias("last"))
            .select(
                "doc_id", "last", F.posexplode_outer("words").alias("position", "word")
            )
            .withColumn("word", ascii_lower(F.col("word")))
        )
        posted = tokens.join(broadcast_if_small(numbered), "word", "left").filter(
            "term IS NOT NULL OR coalesce(position, last) = last"
        )
        postings = save(posted.select("term", "doc_id", "position"))
        frequencies = postings.groupBy("term").agg(F.count("*").alias("frequency"))
        return cls(save(numbered.join(frequencies, "term")), postings)

    def lengths(self) -> DataFrame:
        """Every document's ``n_words``."""
        return self.postings.groupBy("doc_id").agg(
            coalesce_zero(F.max("position") + 1).cast("bigint").alias("n_words")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, save: CheckpointFn = saved
    ) -> DataFrame:
        """Every occurrence of ``phrases`` (a unique ``phrase_id`` and its ``words``).

        Returns ``phrase_id``, ``doc_id``, the word positions ``start`` and exclusive ``end``, and
        ``drift``. A drift of 0 is the exact phrase. Otherwise it is a proximity match: seen from the
        rarest word, each word occurs within ``drift`` positions of its place, and at most ``slop``.
        """
        plans = save(self._rarest_first(phrases))
        rarest = F.col("terms")[0]
        second = F.coalesce(F.get("terms", 1), F.col("terms")[0])
        leads = plans.select(
            "phrase_id",
            "length",
            *alias_columns(term=rarest["term"], place=rarest["place"], second=second)
        )
        candidates = self.postings.join(broadcast_if_small(leads), "term").select(
            "phrase_id",
            "length",
            "doc_id",
            (F.col("position") - F.col("place")).alias("start"),
            "second.*",
        )
        match = ["phrase_id", "length", "doc_id", "start"]
        paired = _intersect_postings(
            candidates, self._postings_of(leads.select("second.term")), slop
        )
        paired = save(paired.select(*match).distinct())

        expected = paired.join(
            broadcast_if_small(plans.select("phrase_id", F.inline("terms"))),
            "phrase_id",
        )
        return (
            _intersect_postings(
                expected, self._postings_of(paired.select("doc_id")), slop
            )
            .groupBy(*match, "place")
            .agg(F.min("drift").alias("drift"))
            .groupBy(*match)
            .agg(*alias_columns(found=F.count("*"), drift=F.max("drift")))
            .filter("found = length")
            .select(
                "phrase_id",
                "doc_id",
                "start",
                (F.col("start") + F.col("length")).alias("end"),
                "drift",
            )
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """The ``terms`` of each phrase by rising frequency. A phrase with a word that never occurs is dropped."""
        return (
            phrases.select(
                "phrase_id",
                F.size("words").alias("length"),
                F.posexplode("words").alias("place", "word"),
            )
            .join(broadcast_if_small(self.terms), "word")
            .groupBy("phrase_id", "length")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("frequency", "place", "term"))
                ).alias("terms")
            )
            .filter(F.size("terms") == F.col("length"))
        )

    def _postings_of(self, keys: DataFrame) -> DataFrame:
        return self.postings.join(
            broadcast_if_small(keys.distinct()), keys.columns, "semi"
        )


def _intersect_postings(
    expected: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """The expected terms that have a posting within ``slop`` of ``start + place``, with its ``drift``."""

    def block(position: Column) -> Column:
        return F.shiftright(position, _BLOCK_BITS)

    due = F.col("start") + F.col("place")
    return (
        expected.withColumn(
            "block", F.explode(F.sequence(block(due - slop), block(due + slop)))
        )
        .join(
            postings.withColumn("block", block(F.col("position"))),
            ["doc_id", "term", "block"],
        )
        .withColumn("drift", F.abs(F.col("position") - due))
        .filter(F.col("drift") <= slop)
    )


def extract_item_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Each ``item_id`` with each distinct run of ``window`` of its ``words``. A shorter item is one run."""
    words = F.transform(alphanumeric_words(F.col("text").cast("string")), ascii_lower)
    items = benchmark.select(
        F.col("item_id").cast("string"), words.alias("words")
    ).filter(F.size("words") > 0)
    firsts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    runs = items.withColumn("first", F.explode(firsts))
    return runs.select(
        "item_id", F.slice("words", F.col("first"), window).alias("words")
    ).distinct()


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Report, for every document, where it repeats ``window`` words of a benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, the word ``spans`` that exact matches cover and their size
    ``n_hit``, the ``items`` matched exactly, and the ``near_items`` matched only within ``slop``.
    Items are ids sorted as strings.

    Items without words match nothing, and repeated items count once. An item without an id marks its
    words but is not listed.

    A null text is empty and a long one is processed whole. Rows without an id are left out, rows that share
    one count once, other columns are ignored, and an empty table gives no rows (``touchline.llm.corpus``).
    """
    with scratch_tables(documents.sparkSession) as save:
        windows = save(extract_item_ngrams(benchmark, window))
        phrases = save(
            windows.select("words")
            .distinct()
            .withColumn("phrase_id", F.monotonically_increasing_id())
        )
        index = PositionalIndex.build(
            documents, phrases.select(F.explode("words").alias("word")), save
        )
        matches = save(index.search(phrases, slop, save))

        owners = broadcast_if_small(
            phrases.join(windows, "words").select("phrase_id", "item_id")
        )
        exact = F.collect_set(F.when(F.col("drift") == 0, F.col("item_id")))
        near = F.array_except(F.collect_set("item_id"), exact)
        items = (
            matches.join(owners, "phrase_id")
            .groupBy("doc_id")
            .agg(*alias_columns(items=exact, near_items=near))
        )
        report = index.lengths().join(
            merged_spans(matches.filter("drift = 0")), "doc_id", "left"
        )
        lists = {
            name: F.coalesce(F.sort_array(name), F.array())
            for name in ("spans", "items", "near_items")
        }
        found = alias_columns(n_hit=coalesce_zero("covered"), **lists)
        return saved(
            report.join(items, "doc_id", "left").select("doc_id", "n_words", *found)
        )
