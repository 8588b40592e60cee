"""Remove long duplicate substrings from a corpus by sorting suffixes to a fixed depth.

Suffixes are sorted by bucket-pointer refinement (Schürmann and Stoye, "An Incomplex Algorithm for Fast
Suffix Array Construction", 2007). Suffixes that still share a bucket when the depth reaches the window
size mark the start of a duplicate window.

The full suffix array would not fit in one task, so suffixes are partitioned by an anchor (minimizer): the
q-gram with the lowest hash in their window. Equal windows have equal anchors and are always co-located.
Adjacent windows usually share an anchor and are shuffled as one fragment, and fragments with a unique anchor
skip the shuffle entirely. Hashes only determine partitioning; all matches are found by comparing bytes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import bind_once, alias_columns, coalesce_zero, total
from touchline.llm.batches import (
    from_flat_bytes,
    lengths_to_offsets,
    enumerate_items,
    to_flat_bytes,
    sorted_duplicate_mask,
    map_slices,
    find_run_starts,
)
from touchline.llm.corpus import total_text_bytes, prepare_documents
from touchline.llm.expressions import replace_spans
from touchline.llm.repeated_keys import KeyBatch, count_repeated_keys
from touchline.llm.spans import merged_spans
from touchline.operators.skew import broadcast_if_small, shard, repartition_and_group
from touchline.session import get_shuffle_partitions
from touchline.storage import CheckpointFn, saved, scratch_tables

# Suffixes are initially bucketed by a prefix that fits in one machine word.
_QGRAM_BYTES = 8
_SORT_BATCH_SIZE = 1 << 18
_HASH_BATCH_SIZE = 1 << 15
_MAX_WINDOWS_PER_FRAGMENT = 2048
# The 64-bit FNV prime, used as the rolling hash base.
_HASH_BASE = 0x100000001B3

_LOCATION_DTYPE = np.dtype(
    [("doc_id", "i8"), ("anchor", "i8"), ("start", "i4"), ("length", "i4")]
)
# Bucket sizing assumes plain 4-byte keys. An anchor is shuffled with its location, so it counts as this many keys.
_KEYS_PER_LOCATION = 1 + _LOCATION_DTYPE.itemsize // 4


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 200, anchor_bytes: int = _SORT_BATCH_SIZE // 2
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never
    cross a document boundary. Returns ``doc_id``, ``n_bytes``, the removed byte ``spans``, their total size
    ``n_removed``, and the ``kept`` bytes, which are invalid UTF-8 if a span splits a character. Texts shorter
    than the window are left unchanged.

    Null text is treated as empty and long texts are not truncated. Rows with a null id are dropped, ids are
    deduplicated, other columns are ignored, and empty input returns no rows (see ``touchline.llm.corpus``).

    To handle skew, an anchor whose distinct fragments exceed ``anchor_bytes`` in total is split using longer
    anchors. This does not affect the result.
    """
    if window < 1:
        raise ValueError("the window must hold a byte")
    documents = prepare_documents(documents)
    gram_sizes = sorted(
        {max(window * percent // 100, 1) for percent in (25, 75, 95, 100)}
    )
    with scratch_tables(documents.sparkSession) as save:
        locations = save(_find_candidate_locations(documents, window, gram_sizes[0]))
        spans = _find_duplicate_spans(
            _extract_fragments(locations, documents),
            window,
            gram_sizes[1:],
            anchor_bytes,
            save,
        )
        removed_spans = saved(spans.withColumnRenamed("owner", "doc_id"))
    output_cols = alias_columns(
        n_bytes=F.octet_length("text").cast("bigint"),
        n_removed=coalesce_zero("covered"),
        spans=F.coalesce("spans", F.array()),
        kept=replace_spans(F.col("text"), F.col("spans")).cast("binary"),
    )
    return documents.join(removed_spans, "doc_id", "left").select(
        "doc_id", *output_cols
    )


def _find_candidate_locations(
    documents: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return each document's locations (``places``) of fragments whose anchor occurs more than once in the corpus."""

    def extract_anchors(batch: pa.RecordBatch) -> KeyBatch:
        fragments = split_into_fragments(*to_flat_bytes(batch["text"]), window, gram)
        fields = [
            batch["doc_id"].to_numpy()[fragments.row],
            fragments.anchor,
            fragments.start,
            fragments.length,
        ]
        return KeyBatch(
            np.rec.fromarrays(fields, _LOCATION_DTYPE),
            fragments.occurrences,
            np.repeat(fragments.anchor, fragments.occurrences),
        )

    estimated_fragments = 2 * total_text_bytes(documents) // (window - gram + 2)
    candidates = count_repeated_keys(
        documents,
        extract_anchors,
        _LOCATION_DTYPE,
        estimated_fragments * _KEYS_PER_LOCATION,
    )
    return candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length", "anchor")).alias("places")
    )


def _extract_fragments(locations: DataFrame, documents: DataFrame) -> DataFrame:
    def slice_fragments(data: Column) -> Column:
        def attach_data(location: Column) -> Column:
            return location.withField(
                "data", F.substring(data, location["start"] + 1, location["length"])
            )

        return F.transform(F.sort_array("places"), attach_data)

    fragments = F.inline_outer(bind_once(F.col("text").cast("binary"), slice_fragments))
    return (
        documents.join(locations, "doc_id")
        .select(F.col("doc_id").alias("owner"), fragments)
        .drop("length")
    )


def _find_duplicate_spans(
    fragments: DataFrame,
    window: int,
    longer_grams: Sequence[int],
    anchor_bytes: int,
    save: CheckpointFn,
) -> DataFrame:
    """Return each owner's merged duplicate spans, given fragments (``owner``, ``start``, ``anchor``, ``data``).

    Identical fragments are deduplicated and counted before suffix sorting. Skewed anchors are split recursively
    with longer q-grams. The longest is the whole window, which leaves one distinct fragment per anchor, so skew
    is always resolved. A split fragment is the ``owner`` of its subfragments, so their ranges are merged before
    being joined back to each of its copies. Subfragments with null ``data`` are known duplicates up to ``end``.
    """
    checkpointed = save(fragments.withColumn("digest", F.unhex(F.sha2("data", 256))))
    fragments = checkpointed.filter("digest IS NOT NULL")
    copy_count = F.sum("copies") if "copies" in fragments.columns else F.count("*")
    distinct = save(
        fragments.groupBy("anchor", "digest", "data").agg(copy_count.alias("copies"))
    )
    anchor_sizes = distinct.groupBy("anchor").agg(
        F.sum(F.octet_length("data")).alias("size")
    )
    skewed_anchors = save(
        anchor_sizes.filter(F.col("size") > anchor_bytes).select("anchor")
    )
    if skewed_anchors.isEmpty() or not longer_grams:
        duplicate_ranges = _find_duplicate_ranges(distinct, window)
    else:
        skewed_anchors = broadcast_if_small(skewed_anchors)
        subfragments = _cut_again(
            distinct.join(skewed_anchors, "anchor", "semi"), window, longer_grams[0]
        )
        skewed_ranges = _find_duplicate_spans(
            subfragments, window, longer_grams[1:], anchor_bytes, save
        ).select("owner", F.inline("spans"))
        duplicate_ranges = _find_duplicate_ranges(
            distinct.join(skewed_anchors, "anchor", "anti"), window
        ).union(skewed_ranges)
    relative_ranges = fragments.selectExpr("owner", "digest", "start AS base").join(
        save(duplicate_ranges), "digest"
    )
    ranges = relative_ranges.selectExpr(
        "owner AS doc_id", "base + start AS start", "base + end AS end"
    )
    if "end" in checkpointed.columns:
        ranges = ranges.union(
            checkpointed.filter("digest IS NULL").select("owner", "start", "end")
        )
    return merged_spans(ranges).withColumnRenamed("doc_id", "owner")


def _cut_again(distinct: DataFrame, window: int, gram: int) -> DataFrame:
    """Split fragments into subfragments using a longer anchor, deduplicating within each batch before the shuffle.

    Only the first of identical subfragments keeps its data. The rest are known duplicates, and each consecutive
    run of them is collapsed into one range. Otherwise periodic text would produce one subfragment per byte.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            data, offsets = to_flat_bytes(batch["data"])
            subfragments = split_into_fragments(data, offsets, window, gram)
            for slice_start in range(
                0, len(subfragments.row), step := _SORT_BATCH_SIZE // window + 1
            ):
                row, start, length, anchor, _ = (
                    column[slice_start : slice_start + step] for column in subfragments
                )
                fragment_idx, position = enumerate_items(length)
                payloads = from_flat_bytes(
                    data[(offsets[row] + start)[fragment_idx] + position],
                    lengths_to_offsets(length),
                )
                owner = batch["digest"].take(row)
                end = start + length
                codes = payloads.dictionary_encode().indices.to_numpy()
                first_idx = np.unique(codes, return_index=True)[1]
                copies = np.bincount(codes, batch["copies"].to_numpy()[row]).astype(
                    np.int64
                )
                yield [
                    owner.take(first_idx),
                    start[first_idx],
                    end[first_idx],
                    anchor[first_idx],
                    payloads.take(first_idx),
                    copies,
                ]
                if len(dup_idx := np.delete(np.arange(len(row)), first_idx)):
                    run_starts = find_run_starts(
                        row[dup_idx], dup_idx - np.arange(len(dup_idx))
                    )
                    runs = [
                        owner.take(dup_idx[run_starts]),
                        start[dup_idx[run_starts]],
                        np.maximum.reduceat(end[dup_idx], run_starts),
                    ]
                    yield [*runs, *[[None] * len(run_starts)] * 3]

    schema = (
        "owner binary, start int, end int, anchor bigint, data binary, copies bigint"
    )
    return map_slices(distinct, split_batches, schema, "data")


def _find_duplicate_ranges(distinct: DataFrame, window: int) -> DataFrame:
    """Shard fragments by anchor, sort the suffixes in each shard, and return each fragment's duplicate ranges."""

    def find_shard_duplicates(fragments: pa.Table) -> pa.Table:
        data, offsets = to_flat_bytes(fragments["data"].combine_chunks())
        lengths = np.diff(offsets)
        suffix_lengths = np.repeat(offsets[1:], lengths) - np.arange(len(data))
        is_duplicate_start = np.repeat(fragments["copies"].to_numpy() > 1, lengths) & (
            suffix_lengths >= window
        )
        is_duplicate_start[find_tied_suffixes(data, suffix_lengths, window)] = True
        suffixes = np.flatnonzero(is_duplicate_start)
        # Group consecutive windows that end in the same fragment into one run.
        run_starts = find_run_starts(
            suffixes - np.arange(len(suffixes)), suffixes + suffix_lengths[suffixes]
        )
        row = np.searchsorted(offsets, suffixes[run_starts], side="right") - 1
        start = suffixes[run_starts] - offsets[row]
        end = start + np.diff(run_starts, append=len(suffixes)) - 1 + window
        return pa.table(
            {"digest": fragments["digest"].take(row), "start": start, "end": end}
        )

    total_bytes = distinct.agg(total(F.octet_length("data"))).first()[0]
    num_shards = max(
        total_bytes // _SORT_BATCH_SIZE, get_shuffle_partitions(distinct.sparkSession)
    )
    sharded = repartition_and_group(
        distinct.withColumn("shard", shard(F.lit(num_shards), "anchor")), "shard"
    )
    return sharded.applyInArrow(
        find_shard_duplicates, "digest binary, start bigint, end bigint"
    )


def find_tied_suffixes(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share their first ``depth`` bytes with another suffix, in sorted order.

    Suffix ``i`` is ``suffix_lengths[i]`` bytes long. Suffixes are first bucketed by their leading q-gram. Each has
    a pointer to its bucket, or -1 once it is unique. A bucket is refined by sorting on the pointers at a later
    offset. Those pointers were just refined too, so each step reuses all earlier sorting and can double the depth.
    """

    def refine_buckets(
        suffixes: np.ndarray, keys: np.ndarray, sorted_depth: int
    ) -> np.ndarray:
        order = np.argsort(keys, kind="stable" if sorted_depth > _QGRAM_BYTES else None)
        tied = order[sorted_duplicate_mask(keys[order])]
        suffixes, keys = suffixes[tied], keys[tied]
        if sorted_depth == depth or not len(suffixes):
            return suffixes
        buckets = np.cumsum(np.diff(keys, prepend=keys[0]) != 0)
        pointers = np.full(len(data) + 1, -1, np.int32)
        pointers[suffixes] = buckets
        offset = min(sorted_depth, depth - sorted_depth)
        next_buckets = pointers[suffixes + offset]
        unresolved = (next_buckets >= 0) & (
            suffix_lengths[suffixes] >= sorted_depth + offset
        )
        return refine_buckets(
            suffixes[unresolved],
            (buckets << 32 | next_buckets)[unresolved],
            sorted_depth + offset,
        )

    q = min(_QGRAM_BYTES, depth)
    prefixes = np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(_QGRAM_BYTES, np.uint8)), strides=1
    )
    candidates = np.flatnonzero(suffix_lengths >= q)
    return refine_buckets(candidates, prefixes[candidates] >> 8 * (_QGRAM_BYTES - q), q)


class Fragments(NamedTuple):
    """Byte ranges of the texts at ``row`` whose windows share an ``anchor``, with its ``occurrences`` count in each."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Fragments:
    """Split texts into overlapping fragments so that each window belongs to exactly one fragment."""
    empty = (np.empty(0, np.int64),) * 2
    change_points, anchors = map(
        np.concatenate, zip(empty, *_iter_anchor_changes(data, window, gram))
    )
    starts = np.union1d(change_points, offsets[offsets <= len(data) - window])
    row = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[row + 1] - window + 1)
    in_bounds = starts < ends
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    row = row[in_bounds]
    anchor = anchors[np.searchsorted(change_points, starts, side="right") - 1]
    relative_start = starts - offsets[row]
    run_starts = find_run_starts(
        row, anchor, relative_start // _MAX_WINDOWS_PER_FRAGMENT
    )
    num_windows = np.add.reduceat(ends - starts, run_starts)
    return Fragments(
        row[run_starts],
        relative_start[run_starts],
        num_windows + window - 1,
        anchor[run_starts],
        np.diff(run_starts, append=len(row)),
    )


def _iter_anchor_changes(
    data: np.ndarray, window: int, gram: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per block, the window offsets at which the anchor position changes and the new anchor hashes."""
    size = _HASH_BATCH_SIZE + window
    grams_per_window = window - gram + 1
    powers, inverses = (
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    inverses *= powers[-1]
    positions = np.arange(size, dtype=np.uint64)
    position_mask = np.uint64((1 << size.bit_length()) - 1)
    prev_anchor_pos = -1
    for block_start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        block = data[block_start : block_start + size - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * inverses[
            : len(prefix_sums) - gram
        ]
        # Pack the position into the low bits to break ties in favor of the leftmost q-gram.
        minima = hashes & ~position_mask | positions[: len(hashes)]
        span = 1
        while span < grams_per_window:
            step = min(span, grams_per_window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        change_points = find_run_starts(minima)
        anchor_positions = (minima[change_points] & position_mask).view(np.int64)
        is_new = block_start + anchor_positions != prev_anchor_pos
        yield block_start + change_points[is_new], hashes[
            anchor_positions[is_new]
        ].view(np.int64)
        prev_anchor_pos = block_start + anchor_positions[-1]
