"""Array helpers for tasks that process Arrow batches of text.

Variable-length values are stored as a flat array plus ``offsets``: value ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.session import changed_setting

T = TypeVar("T")

SLICE_BYTES = 2 << 20

# Lookup tables for ``split_words`` that mark which byte values are part of a word.
NON_SPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC_MASK = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
LETTER_MASK = np.array([byte > 127 or bytes([byte]).isalpha() for byte in range(256)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``SLICE_BYTES`` of ``column``, not counting each slice's first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*find_run_starts(end_offsets // SLICE_BYTES), len(end_offsets)]
        ):
            yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Run ``mapInArrow`` in bounded memory: ``transform`` takes a task's sliced batches and yields lists of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(slice_batches(batches, column)):
            yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps Arrow batches at a few slices, leaving memory for the tasks' own arrays."""
    return changed_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", 4 * SLICE_BYTES
    )


def cache_per_worker(spark: SparkSession, make: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``make`` so that each Python worker calls it only once, however many tasks it runs."""
    # A worker deserializes a broadcast value once and reuses it, so an empty list serves as a per-worker cache.
    worker_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not worker_cache.value:
            worker_cache.value.append(make())
        return worker_cache.value[0]

    return get_or_create


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat items of any width and their offsets. The inverse of ``to_flat_bytes``."""
    byte_offsets = np.asarray(offsets, np.int64) * flat.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into runs of the bytes allowed by ``word_byte_mask``, lowercasing only A-Z.

    Returns all words and each text's offsets into them.
    """
    data, offsets = to_flat_bytes(pc.ascii_lower(texts))
    in_word = word_byte_mask[data]
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    words = from_flat_bytes(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value, in eight-byte blocks. Values must be non-empty."""
    data, offsets = to_flat_bytes(values)
    lengths = np.diff(offsets)
    value_index, block_index = enumerate_items(lengths + 7 >> 3)
    remaining_bytes = lengths[value_index] - 8 * block_index
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )[offsets[value_index] + 8 * block_index]
    trimmed_blocks = blocks << (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
    return np.add.reduceat(
        splitmix64(trimmed_blocks ^ splitmix64(remaining_bytes)),
        np.flatnonzero(block_index == 0),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to offsets into a flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_items(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given value lengths, return the index of the value each item belongs to and the item's position within it."""
    value_index = np.repeat(np.arange(len(lengths)), lengths)
    return (
        value_index,
        np.arange(len(value_index)) - lengths_to_offsets(lengths)[value_index],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sorted_duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once in a sorted array."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[1:] | equals_previous[:-1]


def top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores, highest first. Ties keep their original order."""
    candidates = np.arange(len(scores))
    if len(scores) > count:
        candidates = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return candidates[np.argsort(-scores[candidates], kind="stable")[:count]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
