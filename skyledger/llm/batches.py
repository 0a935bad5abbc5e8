"""Utilities for running NumPy code on size-bounded Arrow batches, plus related array helpers."""

import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Arrays derived from a text batch can use up to 30 times its memory.
BATCH_BYTES = 4 * 2**20

Columns = Mapping[str, pa.Array | np.ndarray | list]

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def with_bounded_batches(df: DataFrame) -> DataFrame:
    """Configure Spark to close each Arrow batch after the row that takes it over ``BATCH_BYTES``.

    An existing session limit takes precedence. Spark only reads the limit at execution time, so the
    setting is left on the session.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    fill: bool = False,
) -> DataFrame:
    """Apply ``func`` to each non-empty, size-bounded batch to produce the columns of ``schema``.

    If ``fill`` is set, batches split by Spark's row limit are coalesced up to ``BATCH_BYTES``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches) if fill else batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return with_bounded_batches(df).mapInArrow(process_partition, schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of segments totalling at most ``limit``. A longer segment gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts. The words of text i start at ``offsets[i]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "Words":
        """Filter the words by a boolean mask, preserving text boundaries."""
        return Words(self.values.filter(mask), lengths_to_offsets(mask)[self.offsets])

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.offsets, self.values)
        return pc.binary_join(word_lists, pa.scalar(" ", self.values.type))
