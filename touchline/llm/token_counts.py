"""Compute exact token counts, encoding large documents in parallel as overlapping chunks.

Tokenization can be wrong near a chunk's boundaries, so adjacent chunks overlap. Their counts are combined
at an offset that is a token boundary in both and that the tokenizer proves stable: no token can cross it,
regardless of the surrounding text. If an overlap has no such offset, the range between the nearest stable
boundaries is retried with a wider overlap, and the counts for the rest of the text are reused.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import is_true, alias_columns
from touchline.llm.batches import map_slices
from touchline.llm.corpus import prepare_documents
from touchline.llm.tokenization import JsonTokenizer, PieceTokenizer, load_tokenizer
from touchline.operators.skew import broadcast_if_small, repartition_by_keys
from touchline.storage import saved

_WIDENING_FACTOR = 32
_CHUNK_SCHEMA = "doc_id bigint, n_bytes bigint, stretch bigint, start bigint"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap: int = 64,
) -> DataFrame:
    """Return each document's UTF-8 size ``n_bytes`` and ``n_tokens``, as if its whole text were encoded at once.

    No special tokens are added, and empty text has zero tokens. Texts longer than ``chunk_chars`` characters
    are chunked; neither ``chunk_chars`` nor ``overlap`` affects the result. A range with no stable offset,
    such as a single repeated letter, is encoded as one chunk regardless of its length.

    Null text is treated as empty and long texts are not truncated. Rows with a null id are dropped, ids are
    deduplicated, other columns are ignored, and empty input returns no rows (see ``touchline.llm.corpus``).
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunks and overlaps must hold a character")
    documents = prepare_documents(documents).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )

    def count_unchunked(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tokenizer = load_tokenizer(tokenizer_path)
        return (
            [batch["doc_id"], batch["n_bytes"], tokenizer.counts(batch["text"])]
            for batch in batches
        )

    is_large = F.length("text") > chunk_chars
    small_doc_counts = map_slices(
        documents.filter(~is_large),
        count_unchunked,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
    parts = split_at_stable_offsets(
        documents.filter(is_large), tokenizer_path, chunk_chars, overlap
    )
    return small_doc_counts.union(
        parts.groupBy("doc_id", "n_bytes").agg(F.sum("n_tokens"))
    )


def split_at_stable_offsets(
    documents: DataFrame, tokenizer_path: str, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split documents (``doc_id``, ``n_bytes``, ``text``) into contiguous parts at stable offsets.

    Each part has the count ``n_tokens`` of tokens that end in (``head``, ``tail``] and the ``overlap`` at which
    it was resolved. A text's first ``head`` is -1 because the tokenizer may prepend a token.
    """
    full_range = F.struct(*alias_columns(head=F.lit(-1), tail=F.length("text")))
    pending = documents.withColumn("stretches", F.array(full_range))
    resolved_parts = []
    while True:
        chunks = repartition_by_keys(
            _split_into_chunks(pending, max(chunk_chars, overlap), overlap),
            "doc_id",
            "start",
        )
        runs = saved(_group_chunk_runs(_encode_chunks(chunks, tokenizer_path, overlap)))
        resolved_parts.append(
            runs.filter("aligned")
            .drop("aligned")
            .withColumn("overlap", F.lit(overlap).cast("bigint"))
        )
        unaligned_runs = runs.filter("NOT aligned")
        if unaligned_runs.isEmpty():
            return reduce(DataFrame.union, resolved_parts)
        retry_ranges = unaligned_runs.groupBy("doc_id").agg(
            F.collect_list(F.struct("head", "tail")).alias("stretches")
        )
        retry_docs = documents.join(
            broadcast_if_small(retry_ranges.select("doc_id")), "doc_id", "semi"
        )
        pending = retry_docs.join(retry_ranges, "doc_id")
        overlap = overlap * _WIDENING_FACTOR


def _split_into_chunks(documents: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split each range in ``stretches`` into chunks that start ``stride`` characters apart and share ``overlap``.

    A range is identified by its ``head`` and is read from one character earlier, so any special handling
    the tokenizer applies at the start of a text falls outside the range.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for document in (row for batch in batches for row in batch.to_pylist()):
            for text_range in document["stretches"]:
                begin, end = max(text_range["head"] - 1, 0), text_range["tail"]
                starts = np.arange(begin, max(end - overlap, begin + 1), stride)
                chunks = [
                    document["text"][start : min(start + stride + overlap, end)]
                    for start in starts
                ]
                metadata = (document["doc_id"], document["n_bytes"], text_range["head"])
                is_first = starts == begin
                is_last = starts == starts[-1]
                yield [
                    *(np.full(len(starts), value) for value in metadata),
                    starts,
                    is_first,
                    is_last,
                    chunks,
                ]

    return map_slices(
        documents,
        chunk_batches,
        f"{_CHUNK_SCHEMA}, first boolean, last boolean, text string",
    )


def _encode_chunks(chunks: DataFrame, tokenizer_path: str, overlap: int) -> DataFrame:
    """Return each chunk's stable offsets ``head`` and ``tail`` (null if not found) and the ``n_tokens`` between them."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            yield [
                *batch.columns[:4],
                *zip(
                    *(
                        _find_stable_span(tokenizer, chunk, overlap)
                        for chunk in batch.to_pylist()
                    )
                ),
            ]

    return map_slices(
        chunks,
        encode_batches,
        f"{_CHUNK_SCHEMA}, head bigint, tail bigint, n_tokens bigint",
    )


def _find_stable_span(
    tokenizer: PieceTokenizer | JsonTokenizer, chunk: dict, overlap: int
) -> tuple:
    text, start = chunk["text"], chunk["start"]
    token_ends = tokenizer.token_ends(text)

    def find_stable_offset(overlap_start: int) -> int | None:
        candidates = token_ends[
            (token_ends > overlap_start) & (token_ends < overlap_start + overlap)
        ].tolist()
        return next(
            (
                start + end
                for end in candidates
                if tokenizer.separates(text[end - 1], text[end])
            ),
            None,
        )

    head = chunk["stretch"] if chunk["first"] else find_stable_offset(0)
    tail = (
        start + len(text) if chunk["last"] else find_stable_offset(len(text) - overlap)
    )
    if head is None or tail is None:
        return head, tail, None
    return (
        head,
        tail,
        np.count_nonzero((token_ends > head - start) & (token_ends <= tail - start)),
    )


def _group_chunk_runs(chunks: DataFrame) -> DataFrame:
    """Group chunks into runs, splitting where adjacent chunks agree on a boundary. Single-chunk runs are ``aligned``."""
    chunk_window = Window.partitionBy("doc_id", "stretch").orderBy("start")
    boundary_matches = is_true(F.col("head") == F.lag("tail").over(chunk_window))
    with_run_ids = chunks.withColumn("agreed", boundary_matches).withColumn(
        "run", F.count_if("agreed").over(chunk_window)
    )
    boundary_cols = alias_columns(
        head=F.min_by("head", "start"), tail=F.max_by("tail", "start")
    )
    runs = with_run_ids.groupBy("doc_id", "n_bytes", "stretch", "run")
    return runs.agg(
        *boundary_cols,
        *alias_columns(n_tokens=F.sum("n_tokens"), aligned=F.count("*") == 1),
    ).drop("stretch", "run")
