"""Quality filtering by the likelihood ratio of hashed n-grams, with built-in functions only.

After Xie et al., "Data Selection for Language Models via Importance Resampling" (2023), with a fixed
threshold in place of resampling: one multinomial is fitted to trusted documents and one to the whole
corpus, and a document scores the mean log ratio of its unigrams and bigrams.
"""

import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import bind_once, alias_columns, coalesce_zero
from touchline.llm.corpus import prepare_documents
from touchline.llm.expressions import split_on_whitespace
from touchline.operators.skew import broadcast_if_small
from touchline.storage import CheckpointFn, saved, scratch_tables

# The weights are broadcast, one row per bucket at most.
MAX_BUCKETS = 1 << 20

# A token is a run of ASCII punctuation, or a run of anything else but ASCII white space. The JVM
# matches a class of listed characters by one lookup, and a class of ranges range by range.
_TOKEN_PATTERN = f"[^{re.escape(string.punctuation + string.whitespace)}]+|[{re.escape(string.punctuation)}]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Weights are whole millionths, so that their sum, and with it the verdict, is the same in any order.
_WEIGHT_UNIT = 1e-6


def score_quality(
    documents: DataFrame,
    trusted: DataFrame,
    threshold: float = -0.25,
    least_words: int = 50,
    most_repeat_percent: int = 50,
    buckets: int = 1 << 16,
    smoothing: float = 4.0,
) -> DataFrame:
    """Judge every document against those whose ``doc_id`` is in ``trusted``.

    Returns ``doc_id``, the columns of ``text_statistics``, and:

    - ``base_failed``: fewer than ``least_words`` words, or over ``most_repeat_percent`` of them repeated.
    - ``kept``: not ``base_failed``, and ``log_ratio`` reaches ``threshold``. A tie is kept.
    - ``log_ratio``: nats per n-gram by which the trusted model explains the text better than the
      corpus model. Ordinary text of a mostly good corpus scores near 0, hence the negative default.

    A text without tokens scores 0, and so does every text if nothing is trusted. Null, repeated and
    unknown trusted ids are ignored.

    A null text is empty and a long one is processed whole. Rows without an id are left out, rows that share
    one count once, other columns are ignored, and an empty table gives no rows (``touchline.llm.corpus``).
    """
    documents = prepare_documents(documents)
    with scratch_tables(documents.sparkSession) as save:
        weights = saved(
            _compute_bucket_weights(documents, trusted, buckets, smoothing, save)
        )
    scores = (
        _hash_ngrams(documents, buckets, "doc_id")
        .join(F.broadcast(weights), "bucket")
        .groupBy("doc_id")
        .agg((F.sum("weight") * _WEIGHT_UNIT / F.count("*")).alias("log_ratio"))
    )
    statistics = compute_text_statistics(documents)
    words = F.col("n_words")
    log_ratio = coalesce_zero("log_ratio")
    failed = (words < least_words) | (
        100 * F.col("n_repeat_words") > most_repeat_percent * words
    )
    verdict = alias_columns(
        base_failed=failed, kept=~failed & (log_ratio >= threshold), log_ratio=log_ratio
    )
    # Saved, because a filter on the verdict would be pushed down and compute the statistics again.
    return saved(
        statistics.join(scores, "doc_id", "left").select(*statistics.columns, *verdict)
    )


def _compute_bucket_weights(
    documents: DataFrame,
    trusted: DataFrame,
    buckets: int,
    smoothing: float,
    save: CheckpointFn,
) -> DataFrame:
    """Each occupied ``bucket`` and its ``weight``: the log of its trusted over its corpus probability.

    ``smoothing`` is added both to the count seen in trusted text and to the count that the corpus
    predicts there, so that a rare n-gram weighs next to nothing. Copies of a text count once, as
    trusted if any of them is; otherwise a good text would be marked down just for being copied.
    """
    if not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must lie between 1 and {MAX_BUCKETS}")
    marks = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    copies = documents.select("doc_id", F.xxhash64("text").alias("content")).join(
        marks, "doc_id", "left"
    )
    firsts = (
        copies.groupBy("content")
        .agg(*alias_columns(doc_id=F.min("doc_id"), trusted=F.max("trusted")))
        .drop("content")
    )
    marked = documents.join(broadcast_if_small(save(firsts)), "doc_id")
    counts = _hash_ngrams(marked, buckets, "trusted").groupBy("bucket")
    counts = counts.agg(*alias_columns(raw=F.count("*"), target=F.count("trusted")))
    all_buckets = Window.partitionBy()
    expected = F.col("raw") * (
        F.sum("target").over(all_buckets) / F.sum("raw").over(all_buckets)
    )
    log_ratio = F.log((F.col("target") + smoothing) / (expected + smoothing))
    return counts.select(
        "bucket", F.round(log_ratio / _WEIGHT_UNIT).cast("bigint").alias("weight")
    )


def _hash_ngrams(documents: DataFrame, buckets: int, carried: str) -> DataFrame:
    """Two rows per token: the bucket of the token, and that of the token with the next one or the end."""
    tokens = documents.select(
        carried, F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0).alias("tokens")
    )
    # An inner explode would add a filter that tokenises each text a second time.
    places = tokens.select(
        carried, "tokens", F.posexplode_outer("tokens").alias("place", "token")
    )
    unigram = F.xxhash64("token")
    bigram = F.xxhash64("token", F.lit(" "), F.get("tokens", F.col("place") + 1))
    hashes = places.filter("token IS NOT NULL").select(
        carried, F.array(unigram, bigram).alias("hashes")
    )
    exploded = hashes.select(carried, F.explode_outer("hashes").alias("hash"))
    return exploded.select(carried, F.pmod("hash", F.lit(buckets)).alias("bucket"))


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Per ``doc_id``, counts over the words between ASCII white space.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``, the characters ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and ``n_repeat_words``, words in
    any run of three that the text holds more than once.
    """
    words = F.col("words")
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[^\x09-\x0D\x20]")
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": bind_once(
            lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
        ),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_repeated_words(words)
        ).otherwise(0),
    }
    split = documents.select(
        "doc_id", "text", split_on_whitespace(F.col("text")).alias("words")
    )
    return split.select(
        "doc_id", *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the runs of three words, so that equal ones are neighbours, and count the words that those cover.

    Runs are first sorted as plain numbers, a hash above a place. Only the few that share a hash are
    then sorted and compared as text.
    """

    def numbered(hashes: Column) -> Column:
        def packed(first: Column, place: Column) -> Column:
            run = first.bitwiseXOR(F.shiftright(hashes[place + 1], 11)).bitwiseXOR(
                F.shiftright(hashes[place + 2], 22)
            )
            return F.shiftleft(run, 31).bitwiseOR(place)

        return F.transform(F.slice(hashes, 1, F.size(hashes) - 2), packed)

    def spelled(packed: Column) -> Column:
        place = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            *alias_columns(
                run=F.concat_ws(" ", words[place], words[place + 1], words[place + 2]),
                place=place,
            )
        )

    numbers = bind_once(F.transform(words, lambda word: F.xxhash64(word)), numbered)
    suspects = F.transform(
        _filter_duplicates_by_key(numbers, lambda number: F.shiftright(number, 31)),
        spelled,
    )
    repeats = _filter_duplicates_by_key(suspects, lambda suspect: suspect["run"])[
        "place"
    ]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(repeats, lambda place: F.sequence(place, place + 2)))
        )
    )


def _filter_duplicates_by_key(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """The elements that share their ``key`` with another. Sorting the elements must sort their keys."""

    def beside_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda one, at: key(one).isin(
                [key(F.get(ordered, at + step)) for step in (-1, 1)]
            ),
        )

    return bind_once(F.sort_array(elements), beside_equal)
