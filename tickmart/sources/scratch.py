"""Materialize intermediate results in a scratch directory shared across the cluster.

Writing a result to storage protects it from executor loss, truncates lineage and enables column
pruning downstream. It also gives the planner an accurate size, so Spark broadcasts it only if small.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickmart.sources import files

# Writer options for data that is mostly paths and IDs, which the default codec compresses poorly.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a one-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tickmart-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame, retaining its files for later reads."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame until the block exits. ``options`` are passed to the writer."""
    folder = new_scratch_path(rows.sparkSession, "stage")
    with files.own_folder(rows.sparkSession, folder):
        yield _write_and_read(rows, folder, **options)


@contextmanager
def staging(**options: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``staged`` for multi-step jobs. All results are cleaned up on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows, **options))


def _write_and_read(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
