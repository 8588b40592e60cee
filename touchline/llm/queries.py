"""Reports that apply each corpus operator to a whole data folder.

The folder contains ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` as Parquet. Reports
return counts and digests instead of the operators' texts and spans, so that two runs are cheap to compare.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, coalesce_zero
from touchline.llm import (
    credentials,
    decontamination,
    hard_negatives,
    jaccard,
    languages,
    license_notices,
    licenses,
    packing,
    quality,
    search,
    substrings,
    token_counts,
    toxicity,
    warc,
)
from touchline.llm.corpus import read_corpus_table, prepare_documents
from touchline.llm.tokenization import get_tokenizer_path
from touchline.operators.skew import broadcast_if_small
from touchline.storage import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
TOKEN_LIMIT = 4096
TOXICITY_THRESHOLD = 0.7
ROWS_PER_ANCHOR = 100


def get_trusted_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    return (
        read_corpus_table(spark, folder, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def packing_report(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each piece."""
    documents = read_corpus_table(spark, folder, "documents")
    pieces = packing.tokenize_into_pieces(
        documents, get_tokenizer_path(BYTE_TOKENIZER, tokenizers), EOS_TOKEN_ID
    )
    return packing.pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def language_report(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = languages.fit_languages(
        documents.filter(~held_out), get_tokenizer_path(PIECE_TOKENIZER, tokenizers)
    )
    predictions = languages.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.find_near_duplicates(read_corpus_table(spark, folder, "documents"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licences and the positions where it names one of the three most common."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(license_notices.NAME_TEMPLATES)
    )
    summary_columns = alias_columns(
        n_base=F.size(name_matches).cast("bigint"),
        first_word=F.array_min(name_matches["start"]),
        last_word=F.array_max(name_matches["start"]),
        base_labels=join_labels(name_matches),
        labels=join_labels(F.col("matches")),
        score=coalesce_zero(F.array_max("matches.score")),
    )
    return licenses.scan_licenses(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_words", *summary_columns
    )


def archive_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read the records back. A corrupt record raises an error."""
    pages = read_corpus_table(spark, folder, "pages")
    records = warc.read_archives(
        warc.write_archives(
            pages, resolve_output_folder(spark, output), datetime.now(UTC)
        )
    )
    corrupt_record_error = F.raise_error(
        F.format_string("%s at byte %d of %s", "error", "offset", "path")
    )
    page_id = F.when(
        F.col("error").isNull(), warc.extract_page_id("record_id")
    ).otherwise(corrupt_record_error)
    refers_to = warc.extract_page_id("refers_to").alias("refers_to")
    return records.select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
    )


def token_count_report(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    documents = read_corpus_table(spark, folder, "documents")
    counts = token_counts.count_tokens(
        documents, get_tokenizer_path(PIECE_TOKENIZER, tokenizers)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 200 bytes."""
    cleaned = substrings.remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents")
    )
    summary_columns = alias_columns(
        n_spans=F.size("spans").cast("bigint"), kept_sha256=F.sha2("kept", 256)
    )
    return cleaned.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics, likelihood ratio and quality verdict."""
    return quality.score_quality(
        read_corpus_table(spark, folder, "documents"),
        get_trusted_doc_ids(spark, folder),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarize the matching items."""
    documents, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    summary_columns = alias_columns(
        n_items=F.size("items").cast("bigint"),
        items_sha256=F.sha2(F.array_join("items", ","), 256),
        contaminated=F.col("n_hit") > 0,
        n_near_items=F.size("near_items").cast("bigint"),
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", *summary_columns
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document, treating the document as a repository and its source as the owner."""
    documents = read_corpus_table(spark, folder, "documents")
    secrets = credentials.scan_secrets(documents, repository="doc_id", owner="source")
    kind = F.col("kind")
    all_kinds = [detector.kind for detector in credentials.DETECTORS]
    base_kinds = [detector.kind for detector in credentials.DETECTORS if detector.base]

    def format_spans(selected_kinds: list[str]) -> Column:
        text = F.concat_ws(":", kind, "start", "end").alias("text")
        span = F.struct("start", F.array_position(F.lit(all_kinds), kind), text)
        return F.array_join(
            F.sort_array(F.collect_list(F.when(kind.isin(selected_kinds), span)))[
                "text"
            ],
            ",",
        )

    doc_ids = documents.select("doc_id").dropna().distinct()
    return (
        doc_ids.join(secrets, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *[F.count_if(kind == name).alias(f"n_{name}") for name in base_kinds],
            *alias_columns(
                base_sha256=F.sha2(format_spans(base_kinds), 256),
                spans=format_spans(all_kinds),
            ),
            *[
                F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}")
                for verdict in ("live", "example")
            ],
        )
    )


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives from all ``embeddings``, using rows whose id is a multiple of 100 as anchors."""
    return hard_negatives.mine_hard_negatives(
        embeddings, F.col("vec_id") % ROWS_PER_ANCHOR == 0
    )


def hard_negative_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report ten hard negatives for each of the top five positives of every hundredth embedding."""
    return build_training_triplets(read_corpus_table(spark, folder, "embeddings"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the documents from training."""
    documents, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    train_labels = broadcast_if_small(
        labels.select("doc_id", "toxic").filter(~held_out)
    )
    scored = toxicity.score_toxicity(
        documents,
        toxicity.fit_toxicity(
            prepare_documents(documents).join(train_labels, "doc_id")
        ),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top ten documents by BM25 score for each benchmark item."""
    return search.rank_documents(
        *(read_corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    )


REPORTS = {
    name: report for name, report in globals().items() if name.endswith("_report")
}
