"""Detect duplicates in a very large set of hash keys with a compact request/response shuffle.

Deduplication starts by filtering out the bulk of a corpus, which shares no keys with the rest. Shuffling
one row per key would cost more than the text itself. Instead, each batch of keys is hash-partitioned into
packed messages, at four bytes per key, and sent to buckets whose number grows with the corpus. The buckets
respond to each batch with its duplicates. A key that repeats within a batch is resolved locally and sent
only once, which keeps a hot key from skewing its bucket.

The numbers of batches and buckets both grow with the corpus, so all-to-all messaging would not scale. Above
``FAN_OUT`` buckets, a message is addressed to a span (a contiguous range) of buckets. A relay collects about
one batch's worth of these messages, repartitions their keys like a regular batch, and routes the responses back.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    sorted_duplicate_mask,
    map_slices,
    splitmix64,
    find_run_starts,
)
from touchline.operators.skew import shard, repartition_and_group

KEYS_AT_ONCE = 1 << 20
FAN_OUT = 1 << 14

# A message holds its batch id (load), key fingerprints (tags) and their owner indices (holders). An even
# share of the batch's owners and their local duplicate counts (settled) is passed through to the response.
# Messages sent to a relay also include each key's destination bucket (routes).
_RESULT_SCHEMA = (
    "bucket bigint, load bigint, owners binary, settled binary, holders binary"
)
_MESSAGE_SCHEMA = f"{_RESULT_SCHEMA}, tags binary, routes binary"
_EMPTY_ARRAY = np.empty(0, np.int32)


class KeyBatch(NamedTuple):
    """A batch of ``owners`` (records with a ``doc_id``), their key ``counts``, and their 64-bit ``keys`` in order."""

    owners: np.ndarray
    counts: np.ndarray
    keys: np.ndarray


def count_repeated_keys(
    documents: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyBatch],
    owner_dtype: np.dtype,
    expected_keys: int,
    all_owners: bool = False,
) -> DataFrame:
    """Return one row per owner with its fields and ``repeats``, the number of its keys that occur more than once.

    There are no false negatives, and the false positive rate is about 1 in 2,000 unique keys. Owners without
    duplicates are omitted unless ``all_owners`` is set. ``expected_keys`` is only used to size the buckets.
    """
    num_buckets = max(
        expected_keys // KEYS_AT_ONCE,
        2 * documents.sparkSession.sparkContext.defaultParallelism,
    )
    spans = _bucket_spans_per_hop(num_buckets)
    fields = [
        (name, pa.from_numpy_dtype(owner_dtype[name])) for name in owner_dtype.names
    ]
    schema = pa.schema([*fields, ("repeats", pa.int32())])

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            _build_key_messages(batch, num_buckets, spans[0])
            for batch in _coalesce_key_batches(map(extract_keys, batches))
            if len(batch.owners)
        )

    def aggregate_responses(responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("bucket")
        owners = _unpack_column(responses, "owners", owner_dtype)
        owner_indices = _unpack_column(responses, "holders", np.int32)
        repeats = _unpack_column(responses, "settled", np.int32) + np.bincount(
            owner_indices, minlength=len(owners)
        )
        output_mask = (repeats > 0) | all_owners
        return pa.table(
            [
                *(owners[name][output_mask] for name in owner_dtype.names),
                repeats[output_mask],
            ],
            schema=schema,
        )

    # Sort so that a retried task produces identical messages.
    messages = map_slices(
        documents.sortWithinPartitions("doc_id"), build_messages, _MESSAGE_SCHEMA
    )
    return (
        _answers(messages, spans)
        .groupBy("load")
        .applyInArrow(aggregate_responses, from_arrow_schema(schema))
    )


def _bucket_spans_per_hop(num_buckets: int) -> list[int]:
    """Return the number of buckets a message covers at each hop. The last hop targets a single bucket."""
    num_hops = max(math.ceil(math.log(num_buckets, FAN_OUT)), 1)
    fan_out = min(math.ceil(num_buckets ** (1 / num_hops)), FAN_OUT)
    return [fan_out**remaining_hops for remaining_hops in reversed(range(num_hops))]


def _answers(parcels: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Compute each message's response. A span has one relay per bucket, so each relay holds about a bucket's keys."""
    span, *remaining_spans = spans
    if not remaining_spans:
        return repartition_and_group(parcels, "bucket").applyInArrow(
            _build_bucket_responses, _RESULT_SCHEMA
        )

    def forward_messages(messages: pa.Table) -> pa.Table:
        return _forward_relay_messages(messages.sort_by("load"), remaining_spans[0])

    def build_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_relay_responses(messages.sort_by("load"), responses)

    relays = repartition_and_group(
        parcels.withColumn(
            "relay", F.col("bucket") * span + shard(F.lit(span), "load")
        ),
        "relay",
    )
    downstream_responses = _answers(
        relays.applyInArrow(forward_messages, _MESSAGE_SCHEMA), remaining_spans
    )
    return relays.cogroup(downstream_responses.groupBy("load")).applyInArrow(
        build_responses, _RESULT_SCHEMA
    )


def _coalesce_key_batches(parts: Iterator[KeyBatch]) -> Iterator[KeyBatch]:
    for first_part in parts:
        buffer = [first_part]
        while sum(len(part.keys) for part in buffer) < KEYS_AT_ONCE and (
            next_part := next(parts, None)
        ):
            buffer.append(next_part)
        yield KeyBatch(*map(np.concatenate, zip(*buffer)))


def _find_repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the keys that occur more than once, and one representative of each distinct key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_duplicate, is_representative = np.zeros((2, len(keys)), bool)
    is_duplicate[order[sorted_duplicate_mask(sorted_keys)]] = True
    is_representative[order[find_run_starts(sorted_keys)]] = True
    return is_duplicate, is_representative


def _build_key_messages(batch: KeyBatch, num_buckets: int, span: int) -> list:
    batch_id = batch.owners["doc_id"][0]
    keys = splitmix64(batch.keys)
    owner_indices = np.repeat(
        np.arange(len(batch.owners), dtype=np.int32), batch.counts
    )
    is_duplicate, is_representative = _find_repeats(keys)
    local_repeats = np.bincount(
        owner_indices[is_duplicate], minlength=len(batch.owners)
    ).astype(np.int32)
    if not len(keys):
        return [
            [batch_id % num_buckets // span],
            [batch_id],
            [batch.owners.tobytes()],
            [local_repeats.tobytes()],
            [b""],
            [b""],
            [b""],
        ]

    keys = keys[is_representative]
    routes = ((keys >> 32) * np.uint64(num_buckets) >> 32).astype(np.uint32)
    # A tag is a 31-bit fingerprint of the key, plus a low bit that flags a key already counted as a duplicate.
    return _partition_into_messages(
        batch_id,
        span,
        owner_indices[is_representative],
        keys.astype(np.uint32) << 1 | is_duplicate[is_representative],
        routes,
        batch.owners,
        local_repeats,
    )


def _partition_into_messages(
    name: int,
    span: int,
    owner_indices: np.ndarray,
    tags: np.ndarray,
    routes: np.ndarray,
    *shared: np.ndarray,
) -> list:
    """Build the columns of one message per non-empty ``span`` of buckets, splitting the ``shared`` arrays evenly."""
    destinations = routes // span
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max())), kind="stable"
    )
    destinations = destinations[order]
    owner_indices = owner_indices[order]
    # Owner indices are sorted within a message, so delta encoding makes them highly compressible.
    starts = find_run_starts(destinations)
    deltas = np.diff(owner_indices, prepend=np.int32(0))
    deltas[starts] = owner_indices[starts]
    offsets = np.append(starts, len(tags))
    return [
        destinations[starts],
        np.full(len(starts), name),
        *(
            from_flat_bytes(
                values, np.arange(len(offsets)) * len(values) // len(starts)
            )
            for values in shared
        ),
        from_flat_bytes(deltas, offsets),
        from_flat_bytes(tags[order], offsets),
        from_flat_bytes(routes[order], offsets) if span > 1 else [b""] * len(starts),
    ]


def _collect_relay_keys(parcels: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the ``tags`` and ``routes`` received by a relay, followed by their ``_find_repeats`` masks."""
    tags, routes = (
        _unpack_column(parcels, name, np.uint32) for name in ("tags", "routes")
    )
    return tags, routes, *_find_repeats(routes.astype(np.uint64) << 32 | tags >> 1)


def _forward_relay_messages(parcels: pa.Table, span: int) -> pa.Table:
    """Build a relay's outgoing messages, using each key's position among the received keys as its owner index."""
    tags, routes, is_duplicate, is_representative = _collect_relay_keys(parcels)
    schema = parcels.drop_columns("relay").schema
    if not len(tags):
        return schema.empty_table()
    key_arrays = (
        np.flatnonzero(is_representative).astype(np.int32),
        (tags | is_duplicate)[is_representative],
        routes[is_representative],
    )
    return pa.table(
        _partition_into_messages(
            parcels["relay"][0].as_py(), span, *key_arrays, _EMPTY_ARRAY, _EMPTY_ARRAY
        ),
        schema=schema,
    )


def _build_relay_responses(parcels: pa.Table, responses: pa.Table) -> pa.Table:
    """Respond to a relay's incoming messages with the duplicates found locally and those reported downstream."""
    tags, _, is_duplicate, _ = _collect_relay_keys(parcels)
    if len(responses):
        is_duplicate[_unpack_column(responses, "holders", np.int32)] = True
    return _build_owner_responses(
        parcels, np.flatnonzero(is_duplicate & (tags & 1 == 0))
    )


def _build_bucket_responses(parcels: pa.Table) -> pa.Table:
    """Respond to one bucket's messages with the owner indices of duplicates their batches have not yet counted."""
    tags = _unpack_column(parcels, "tags", np.uint32).astype(np.uint64)
    sorted_entries = np.sort(tags << 32 | np.arange(len(tags), dtype=np.uint64))
    new_duplicates = sorted_entries[
        sorted_duplicate_mask(sorted_entries >> 33) & (sorted_entries >> 32 & 1 == 0)
    ]
    return _build_owner_responses(parcels, np.sort(new_duplicates.astype(np.uint32)))


def _build_owner_responses(parcels: pa.Table, positions: np.ndarray) -> pa.Table:
    """Build responses with the owner indices of the keys at ``positions`` (ascending, indexed across all messages)."""
    deltas, offsets = to_flat_bytes(parcels["holders"].combine_chunks())
    prefix_sums = np.cumsum(np.append(0, deltas.view(np.int32)))
    offsets = offsets // 4
    owner_indices = (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    ).astype(np.int32)
    packed_indices = from_flat_bytes(
        owner_indices[positions], np.searchsorted(positions, offsets)
    ).cast(parcels["holders"].type)
    return parcels.select(["bucket", "load", "owners", "settled"]).append_column(
        "holders", packed_indices
    )


def _unpack_column(parcels: pa.Table, column: str, dtype: np.dtype) -> np.ndarray:
    return to_flat_bytes(parcels[column].combine_chunks())[0].view(dtype)
