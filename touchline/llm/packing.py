"""Pack tokenised documents into fixed-length training sequences.

Uses shortest-pack-first histogram packing, following Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Only the length histogram is packed, so planning cost depends on the
sequence length rather than the corpus size. Pieces are then assigned to the planned slots by their rank
among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import array_sum, alias_columns
from touchline.llm.batches import (
    from_flat_bytes,
    lengths_to_offsets,
    enumerate_items,
    map_slices,
    cache_per_worker,
)
from touchline.llm.corpus import prepare_documents
from touchline.llm.tokenization import TOKEN_ID_DTYPE, JsonTokenizer
from touchline.operators.skew import shard
from touchline.storage import saved

_PIECES_PER_SHARD = 64
_MAX_SHARDS = 8192
_SLOT_COLUMNS = "length first_rank end_rank per_pack first_sequence first_offset"


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` totalling ``used`` tokens, and the number of ``packs`` that use it."""

    used: int
    lengths: tuple[int, ...]
    packs: int


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length``, the document's token count ``doc_tokens``,
    and its ``ids`` encoded as little-endian uint32. Empty text produces one piece containing only ``end_id``.

    Null text is treated as empty and long text is not truncated. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input returns no rows (see ``touchline.llm.corpus``).
    """
    get_tokenizer = cache_per_worker(
        documents.sparkSession, lambda: JsonTokenizer(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            token_ids, offsets = get_tokenizer().encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            rows, piece_indices = enumerate_items(-(-token_counts // capacity))
            lengths = np.minimum(
                token_counts[rows] - piece_indices * capacity, capacity
            )
            pieces = from_flat_bytes(
                np.insert(token_ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            )
            yield [
                batch["doc_id"].take(rows),
                piece_indices * capacity,
                lengths,
                token_counts[rows],
                pieces,
            ]

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_slices(prepare_documents(documents), tokenize_batches, schema)


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece, given its ``length`` and unique (``doc_id``, ``start``).

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are ordered by a hash
    of their key, so packing is deterministic. Other columns are passed through.
    """
    pieces_df = saved(pieces_df.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces_df.groupBy(valid_length).count().take(capacity + 1))
    if None in histogram:
        raise ValueError(f"every piece must hold between 1 and {capacity} tokens")
    # Both broadcast tables are bounded by the capacity: one row per length, and a few patterns per length.
    spark = pieces_df.sparkSession
    shard_counts = [
        (length, min(-(-count // _PIECES_PER_SHARD), _MAX_SHARDS))
        for length, count in histogram.items()
    ]
    shard_counts = spark.createDataFrame(_to_int64_table(shard_counts, "length shards"))
    slots = list(_iter_slots(plan_patterns(histogram, capacity)))
    slots = spark.createDataFrame(_to_int64_table(slots, _SLOT_COLUMNS))

    ranked_df = _rank_within_length(
        pieces_df.select("length", F.struct("*").alias("piece")).join(
            F.broadcast(shard_counts), "length"
        )
    )
    assigned_df = ranked_df.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned_df.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_pack AS sequence_id",
        "first_offset + (rank - first_rank) % per_pack * length AS offset",
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs, opening new packs when none has room."""
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
                num_assigned = min(shortest.packs, remaining)
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        shortest.used + length,
                        (*shortest.lengths, length),
                        num_assigned,
                    ),
                )
                if num_assigned < shortest.packs:
                    heapq.heappush(
                        patterns, shortest._replace(packs=shortest.packs - num_assigned)
                    )
                remaining -= num_assigned
            else:
                # No existing pack has room for this length, so each new pack can be filled in one step.
                per_pack = min(capacity // length, remaining)
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        per_pack * length, (length,) * per_pack, remaining // per_pack
                    ),
                )
                remaining %= per_pack
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, pieces per pack, and first sequence id and offset for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            per_pack = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += per_pack * pattern.packs
            yield length, first_rank, next_rank[
                length
            ], per_pack, first_sequence, offset
            offset += per_pack * length
        first_sequence += pattern.packs


def _to_int64_table(rows: list[tuple[int, ...]], columns: str) -> pa.Table:
    column_names = columns.split()
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _rank_within_length(pieces_df: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are sharded to avoid skew, then offset by shard counts."""
    pieces_df = pieces_df.withColumn(
        "shard", shard(F.col("shards"), "piece.doc_id", "piece.start")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets_df = (
        pieces_df.groupBy("length", "shard")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("piece.doc_id", "piece.start")
    )
    return pieces_df.join(shard_offsets_df, ["length", "shard"]).withColumn(
        "rank", F.col("before") + rank_in_shard - 1
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate the output of ``pack_pieces`` into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``.

    A sequence is padded to ``capacity`` unless its length is a power of two. ``pack_pieces`` produces no nulls or
    duplicate pieces; other columns are ignored, and empty input returns no rows.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    num_tokens = array_sum("pieces.length")
    padded_length = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity).cast("int")
    )
    padded_ids = F.rpad(
        concatenated_ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    columns = alias_columns(
        ids=padded_ids, doc_ids=F.col("pieces.doc_id"), lengths=F.col("pieces.length")
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", *columns)
    )
