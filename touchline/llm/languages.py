"""Language identification with one unigram model per language over a fixed, published vocabulary.

A text's likelihood is marginalised over all segmentations into subword pieces, as in Kudo, "Subword
Regularization" (2018), so no language depends on the segmentation a tokenizer happens to prefer. Pieces never
cross word boundaries, so the likelihood factorises over words, and each distinct word in a batch is scored once.

The model is a table with one row per language. Languages are fitted and scored in groups, so the
number of languages is not limited.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import array_sum, alias_columns
from touchline.llm.batches import LETTER_MASK, map_slices, split_words
from touchline.llm.corpus import prepare_documents
from touchline.llm.lattice import Lattice, PieceTrie
from touchline.llm.tokenization import PieceTokenizer
from touchline.operators.skew import shard
from touchline.storage import saved, scratch_tables

UNDETERMINED = "und"

# Together with the vocabulary size, this bounds how much of the model the driver and each task hold in memory.
LANGUAGES_PER_GROUP = 128

_LANGUAGES_PER_BATCH = 8
# Probability mass distributed uniformly over all pieces, including unseen ones.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` holds each ``lang``, its ``prior``, and its ``probabilities`` for the pieces in ``trie``."""

    trie: PieceTrie
    languages: DataFrame


def fit_languages(
    labelled_df: DataFrame, vocabulary_path: str, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the ``text`` of every document that has a ``lang``, using a SentencePiece vocabulary.

    Word counts are computed once, so each of the ``iterations`` of expectation maximisation reads only the
    distinct words. If there are no labelled documents, the model contains no languages.

    Null text is treated as empty and counts towards its language's prior; long text is not truncated. Rows with
    a null id or ``lang`` are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    labelled_df = (
        prepare_documents(labelled_df, "lang")
        .filter("lang IS NOT NULL")
        .select("text", F.col("lang").cast("string"))
    )
    spark = labelled_df.sparkSession
    trie = PieceTrie(PieceTokenizer(vocabulary_path).spellings)
    num_documents, num_languages = labelled_df.agg(
        F.count("*"), F.count_distinct("lang")
    ).first()
    with scratch_tables(spark) as checkpoint:

        def fit_group(group_df: DataFrame) -> DataFrame:
            doc_counts = group_df.groupBy("lang").count().toArrow().sort_by("lang")
            word_counts_df = checkpoint(
                _count_words(group_df, doc_counts["lang"].to_pylist())
            )
            probabilities = np.full((trie.size, len(doc_counts)), 1 / trie.size)
            for _ in range(iterations):
                expected_counts = _compute_expected_counts(
                    word_counts_df, trie, probabilities
                )
                probabilities = (1 - _SMOOTHING) * expected_counts / np.maximum(
                    expected_counts.sum(axis=0), 1
                ) + _SMOOTHING / trie.size
            columns = {
                "lang": doc_counts["lang"],
                "prior": doc_counts["count"].to_numpy() / num_documents,
                "probabilities": pa.array(
                    list(probabilities.T), pa.list_(pa.float64())
                ),
            }
            return checkpoint(spark.createDataFrame(pa.table(columns)))

        return LanguageModel(
            trie,
            saved(
                functools.reduce(
                    DataFrame.union, map(fit_group, _groups(labelled_df, num_languages))
                )
            ),
        )


def write_model(model: LanguageModel, path: str) -> None:
    """Write ``model`` to a new Parquet table, one row per language, for reuse on unlabelled corpora."""
    model.languages.withColumn("vocabulary", F.lit(model.trie.digest())).write.parquet(
        path
    )


def read_model(spark: SparkSession, path: str, vocabulary_path: str) -> LanguageModel:
    """Load a model written by ``write_model``. The vocabulary must match the one it was fitted on."""
    model_df = spark.read.parquet(path)
    trie = PieceTrie(PieceTokenizer(vocabulary_path).spellings)
    if not model_df.filter(F.col("vocabulary") != trie.digest()).isEmpty():
        raise ValueError(
            f"{path} was fitted on another vocabulary than {vocabulary_path}"
        )
    return LanguageModel(trie, model_df.drop("vocabulary"))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language (``lang_pred``) and its posterior probability (``score``) from the text alone.

    Ties are broken by language sort order. The result is ``und`` with score 0 if the text has no letters
    or the model contains no languages.

    Null text is treated as empty and long text is not truncated. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input returns no rows (see ``touchline.llm.corpus``).
    """
    documents, group_dfs = prepare_documents(documents), _groups(
        model.languages, model.languages.count()
    )
    prediction_dfs = [
        _predict_in_group(group_df.toArrow().sort_by("lang"), model.trie, documents)
        for group_df in group_dfs
    ]
    prediction = F.struct("surprise", "lang", "score")
    if len(prediction_dfs) == 1:
        return prediction_dfs[0].select(
            "doc_id", F.col("lang").alias("lang_pred"), "score"
        )
    candidates_df = (
        functools.reduce(DataFrame.union, prediction_dfs)
        .groupBy("doc_id")
        .agg(F.collect_list(prediction).alias("all"))
    )
    best = F.array_min("all")
    normaliser = array_sum(
        "all",
        lambda candidate: F.exp(best["surprise"] - candidate["surprise"])
        / candidate["score"],
        "double",
    )
    score = F.when(best["score"] > 0, 1 / normaliser).otherwise(0.0)
    return candidates_df.select(
        "doc_id", *alias_columns(lang_pred=best["lang"], score=score)
    )


def _groups(df: DataFrame, num_languages: int) -> list[DataFrame]:
    num_groups = max(math.ceil(num_languages / LANGUAGES_PER_GROUP), 1)
    return [
        df.filter(shard(F.lit(num_groups), "lang") == group_id)
        for group_id in range(num_groups)
    ]


def _predict_in_group(
    group: pa.Table, trie: PieceTrie, documents: DataFrame
) -> DataFrame:
    """Return each document's best ``lang`` in a group, its within-group ``score`` and negative log joint probability."""
    labels = pa.array([*group["lang"].to_pylist(), UNDETERMINED])
    log_priors = np.log(group["prior"].to_numpy())
    probabilities = (
        pc.list_flatten(group["probabilities"])
        .to_numpy()
        .reshape(len(group), trie.size)
        .T
    )

    def compute_log_joint(texts: pa.Array) -> np.ndarray:
        words, offsets = split_words(texts, LETTER_MASK)
        words = words.dictionary_encode()
        lattice = Lattice(trie, words.dictionary)
        word_ids = words.indices.to_numpy()
        row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        text_scores = []
        for start in range(0, len(log_priors), _LANGUAGES_PER_BATCH):
            word_scores = lattice.log_likelihoods(
                probabilities[:, start : start + _LANGUAGES_PER_BATCH].copy()
            )
            text_scores += [
                np.bincount(row_indices, lang_scores[word_ids], len(texts))
                for lang_scores in word_scores.T
            ]
        return np.column_stack(text_scores) + log_priors

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        letter_pattern = regex.compile(r"\p{L}")
        has_languages = len(log_priors) > 0
        for batch in batches:
            log_joint = (
                compute_log_joint(batch["text"])
                if has_languages
                else np.zeros((len(batch), 1))
            )
            is_classifiable = np.array(
                [
                    has_languages and letter_pattern.search(text) is not None
                    for text in batch["text"].to_pylist()
                ]
            )
            label_ids = np.where(
                is_classifiable, log_joint.argmax(axis=1), len(log_priors)
            )
            max_log_joint = log_joint.max(axis=1)
            yield [
                batch["doc_id"],
                labels.take(label_ids),
                is_classifiable
                / np.exp(log_joint - max_log_joint[:, None]).sum(axis=1),
                -max_log_joint,
            ]

    return map_slices(
        documents,
        predict_batches,
        "doc_id bigint, lang string, score double, surprise double",
    )


def _count_words(labelled_df: DataFrame, languages: list[str]) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            words, offsets = split_words(batch["text"], LETTER_MASK)
            words = words.dictionary_encode()
            lang_ids = np.repeat(
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy(),
                np.diff(offsets),
            )
            pair_keys = (
                words.indices.to_numpy().astype(np.int64) * len(languages) + lang_ids
            )
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            yield [
                pair_keys % len(languages),
                words.dictionary.take(pair_keys // len(languages)),
                counts,
            ]

    partial_counts_df = map_slices(
        labelled_df, count_batches, "language int, word binary, count bigint"
    )
    return partial_counts_df.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )


def _compute_expected_counts(
    word_counts_df: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step. Tasks return partial sums per piece and language rather than individual words."""

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        expected_counts = np.zeros(probabilities.shape)
        for batch in batches:
            lang_ids = batch["language"].to_numpy()
            word_counts = batch["count"].to_numpy()
            Lattice(trie, batch["word"]).add_expected_uses(
                expected_counts, probabilities, lang_ids, word_counts
            )
        yield [np.flatnonzero(expected_counts), expected_counts[expected_counts != 0]]

    partial_counts_df = map_slices(
        word_counts_df, accumulate_counts, "cell bigint, uses double", "word"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(totals["cell"], totals["uses"], probabilities.size).reshape(
        probabilities.shape
    )
