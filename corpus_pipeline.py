"""Turn a raw corpus into packed training sequences.

    python corpus_pipeline.py DATA OUTPUT [--work FOLDER]

DATA contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage reads the output of
the previous one, and all but the last preserve the document schema. Edge cases are handled as in
``touchline.llm.corpus``: rows with a null id are dropped, rows are deduplicated by id, and null text
is treated as empty but remains null. With ``--work``, each stage's output is checkpointed to that
folder, and rerunning the command resumes from the last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import credentials, decontamination, jaccard, packing, quality
from touchline.llm.corpus import deduplicate_by_key, read_corpus_table
from touchline.llm.queries import BYTE_TOKENIZER, EOS_TOKEN_ID, get_trusted_doc_ids
from touchline.llm.stages import count_documents_by_stage, resume_pipeline
from touchline.llm.tokenization import get_tokenizer_path
from touchline.operators.skew import broadcast_if_small
from touchline.session import build_session
from touchline.storage import saved, scratch_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted set. Empty texts count as short."""
    return _exclude_rejected(
        docs,
        quality.score_quality(docs, get_trusted_doc_ids(spark, sf_dir)).filter(
            "NOT kept"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are never clustered and are kept."""
    return _exclude_rejected(
        docs, jaccard.find_near_duplicates(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _exclude_rejected(
        docs,
        decontamination.find_contamination(docs, benchmark_df, slop=0).filter(
            "n_hit > 0"
        ),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every detected secret and update ``n_chars``. No documents are filtered out."""
    docs = deduplicate_by_key(docs)
    return credentials.redact(
        docs, credentials.scan_secrets(docs, repository="doc_id", owner="source")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces, checksum each piece's token ``ids`` and pack the pieces into sequences."""
    pieces_df = packing.tokenize_into_pieces(
        docs, get_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID
    )
    return packing.pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return saved(final_stage(spark, docs, sf_dir))


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    docs = deduplicate_by_key(docs)
    rejected_df = broadcast_if_small(rejected_df.select("doc_id"))
    return docs.join(rejected_df, docs["doc_id"] == rejected_df["doc_id"], "anti")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into packed training sequences."
    )
    parser.add_argument(
        "data", metavar="DATA", help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="new folder for the packed pieces"
    )
    parser.add_argument(
        "--work",
        metavar="FOLDER",
        help="keep each stage's result here, and reuse finished ones",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if args.work:
        stage_outputs = resume_pipeline(spark, STAGES, args.data, args.work)
        count_documents_by_stage(stage_outputs).show(truncate=False)
        *_, packed_df = stage_outputs.values()
    else:
        packed_df = run(spark, args.data)
    packed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
