"""Helpers for running NumPy and Arrow code on executors in size-bounded batches."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import vitrine
from vitrine.scratch import generate_scratch_path
from vitrine.sources.files import write_file

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use about 20x the memory of the input text, so process text in slices.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts = weakref.WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it.

    Also set the Arrow batch size to ``SLICE_BYTES`` unless the session already configures it. Each
    task holds several off-heap copies of a batch, and Spark's default is 32 times larger.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        package_dir = Path(vitrine.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = f"{generate_scratch_path(spark, 'library')}.zip"
        write_file(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to Arrow arrays.

    Spark runs several of these UDFs in one Python process. It also inlines them into any filter on
    their output, so materialize expensive results before filtering to avoid recomputation.
    """
    prepare_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(apply, return_type)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF with ``make_arrow_udf`` that processes one string or binary column in slices."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return make_arrow_udf(spark, apply_in_slices, return_type)


def sliced_batches(batches: Batches, column: str = "text") -> Batches:
    """Split batches so that each holds about ``SLICE_BYTES`` of text."""
    for batch in batches:
        for row_slice in text_slices(batch[column]):
            yield batch[row_slice]


def text_slices(texts: pa.Array) -> list[slice]:
    """Return row slices of at most ``SLICE_BYTES``, not counting the last text in each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return non-empty slices whose total size, excluding the last item, is below ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(sizes)])]


def to_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``values``, split at the given element ``offsets``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_rows(
    rows: pa.Array | pa.ChunkedArray, dtype: str | np.dtype
) -> np.ndarray:
    """Concatenate binary rows into a flat NumPy array of ``dtype``."""
    return np.frombuffer(b"".join(row.as_buffer() for row in rows), dtype)
