"""Helpers for running this package's Python code on executors, in size-bounded slices."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.files import new_file
from shopfloor.sources.folder import Folder
from shopfloor.workspace import new_temp_path

# Text bytes or list elements processed per slice. Intermediate arrays are tens of times larger.
SLICE_SIZE = 2 << 20

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, whether or not it is installed there.

    Does nothing if the package was imported from an archive, since it was then already submitted with the job.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    path = f"{Folder(spark, new_temp_path(spark, 'code')).address()}.zip"
    with new_file(path) as sink:
        sink.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_bounds(
    sizes: np.ndarray, limit: int = SLICE_SIZE
) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges whose ``sizes`` sum to at most ``limit`` plus one row. Rows are never split."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def get_value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices bounded by the size of ``column``, preserving row order."""
    for batch in batches:
        for start, end in slice_bounds(get_value_sizes(batch[column])):
            yield batch[start:end]


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a string or list column."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            for start, end in slice_bounds(get_value_sizes(values)):
                yield func(values[start:end])
            # Python workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    ship_package(spark)
    # Mark as nondeterministic so that Spark does not re-evaluate the UDF in every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
