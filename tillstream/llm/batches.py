"""Utilities for running NumPy code on Arrow batches inside Spark tasks."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillstream.scratch import create_scratch_folder
from tillstream.sources.files import write_file_atomically

BatchIterator = Iterator[pa.RecordBatch]

_contexts_with_package = weakref.WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    package_dir = Path(__file__).resolve().parents[1]
    # A package imported from an archive has already been distributed via `--py-files`.
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    zip_path = f"{create_scratch_folder(spark, 'library')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    write_file_atomically(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], BatchIterator], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, first ensuring that executors can import this package."""
    ship_package_to_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices of about `target_size` in total size.

    A slice may exceed the target, but by less than the size of its last item.
    """
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_by_text_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Apply `slice_by_size` to the byte lengths of `texts`."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), target_bytes
    )


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 21
) -> BatchIterator:
    """Split batches into chunks with about `target_bytes` of `text` to bound task memory usage."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each position in the flattened values."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def unpack_binary_array(
    array: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's data as a flat `dtype` array, along with item offsets."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and offsets. Inverse of `unpack_binary_array`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def compress_array(values: np.ndarray, dtype: str) -> bytes:
    """Compress an array with a byte shuffle and zstd, which works well for mostly small values."""
    byte_planes = (
        values.astype(dtype, copy=False)
        .view(np.uint8)
        .reshape(-1, np.dtype(dtype).itemsize)
        .T
    )
    return byte_planes.size.to_bytes(8, "little") + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def decompress_array(data: bytes, dtype: str) -> np.ndarray:
    """Restore an array compressed by `compress_array`."""
    byte_planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(list(byte_planes), axis=1).view(dtype).ravel()
