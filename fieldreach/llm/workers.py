"""Python worker utilities: package distribution, Arrow batch size limits, and Arrow/NumPy list conversion."""

import io
import zipfile
from collections.abc import Sequence
from contextlib import closing
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from fieldreach.storage.scratch import get_checkpoint_dir

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once per context, and cap Arrow batches at 4 MB unless already configured.

    A batch of text grows about tenfold in memory during processing, so Spark's default of 64 MB is too large.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{get_checkpoint_dir(spark)}/fieldreach-{uuid4().hex}.zip"
    )
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    with closing(fs.create(path, False)) as stream:
        stream.write(archive.getvalue())
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _initialized_contexts.add(spark.sparkContext)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists are treated as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0)
    return np.asarray(pc.list_flatten(list_array)), np.asarray(lengths).astype(np.int64)


def build_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def split_list_array(list_array: pa.Array) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each list. Null lists are treated as empty."""
    values, lengths = flatten_list_array(list_array)
    return [
        values[end - length : end]
        for end, length in zip(np.cumsum(lengths).tolist(), lengths.tolist())
    ]
