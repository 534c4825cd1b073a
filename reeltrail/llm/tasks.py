"""Running NumPy and plain Python inside tasks, on slices of text of a bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20


def register_pickle_by_value(module: str) -> None:
    """Send a module's code along with the tasks, so that executors need not have the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


register_pickle_by_value(__name__)


def map_arrow_slices(
    rows: DataFrame,
    text: str,
    compute: Callable[[pa.RecordBatch], Mapping[str, Sequence]],
    adds: str,
    keep: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The columns ``keep`` of each row, and the columns ``adds`` that ``compute`` returns for it.

    ``compute`` gets whole rows, with about ``slice_bytes`` in the column ``text`` at a time.
    """
    added = StructType.fromDDL(adds)
    fields = list(to_arrow_schema(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slice_batches(batches, text, slice_bytes):
            values = compute(part)
            new = [pa.array(values[field.name], field.type) for field in fields]
            names = [*keep, *(field.name for field in fields)]
            yield pa.record_batch([*(part[name] for name in keep), *new], names)

    return rows.mapInArrow(
        run, StructType([*(rows.schema[name] for name in keep), *added])
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], text: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows. A slice exceeds ``slice_bytes`` by one row at most.

    The column ``text`` holds a text that is not null, or a struct of such texts.
    """
    for batch in batches:
        texts = (
            batch[text].flatten()
            if pa.types.is_struct(batch[text].type)
            else [batch[text]]
        )
        sizes = sum(
            pc.binary_length(each).to_numpy().astype(np.int64) for each in texts
        )
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // slice_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null texts end to end, and the offsets that bound each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`: the stretches between ``bounds``, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two neighbouring bounds, which cover all values."""
    sums = np.zeros(len(bounds) - 1)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        sums[filled] = np.add.reduceat(values, bounds[filled], dtype=np.float64)
    return sums


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place and from the end, filled up with zeros, as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``lengths`` whole numbers from each of the ``starts``, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def split_by_cost(
    items: np.ndarray, costs: np.ndarray | int, budget: int
) -> list[np.ndarray]:
    """Cut ``items`` into stretches whose ``costs`` exceed the ``budget`` by one item's at most."""
    parts = (np.cumsum(np.broadcast_to(costs, len(items))) - costs) // budget
    return np.split(items, np.flatnonzero(np.diff(parts)) + 1) if len(items) else []


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place that has as many."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
