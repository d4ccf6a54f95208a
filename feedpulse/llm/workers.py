"""Utilities for running this package's code in Spark's Python workers on slices of bounded size."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedpulse.scratch import get_checkpoint_dir
from feedpulse.sources.files import write_bytes

# Target size of each slice of texts. A single text is never split, even if it exceeds this size.
SLICE_BYTES = 4 * 2**20

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to all current and future executors so they can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    # If running from an archive, the package was submitted with the application and is already on the executors.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_path = (
        f"{get_checkpoint_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    spark.sparkContext.addPyFile(write_bytes(spark, archive_path, buffer.getvalue()))
    _shipped_contexts.add(spark.sparkContext)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python workers can decode the text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, stop)`` ranges whose total size, excluding the last row, is below ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split an array of strings or numeric lists into slices of about :data:`SLICE_BYTES`."""
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        values = values.cast(pa.string())
        sizes = pc.binary_length(values).to_numpy()
    return (values[start:stop] for start, stop in slice_bounds(sizes, SLICE_BYTES))


def apply_sliced(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF, one slice at a time, to a column of sanitized strings or numeric arrays."""
    ship_package(SparkSession.active())

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    # Marked non-deterministic only to stop the optimizer from inlining the UDF into a filter and evaluating it twice.
    return F.arrow_udf(map_slices, return_type).asNondeterministic()(column)
