"""File system operations that Spark has no API for, on any Hadoop-compatible storage."""

import random
import re
import secrets
import threading
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from uuid import uuid4

from pyarrow import ArrowException, fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


class LockTimeout(TimeoutError):
    """Timed out waiting for another writer to release the lock."""


class LockLost(RuntimeError):
    """The lease expired while its holder was stalled, so another writer may have taken the lock."""


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI Spark resolves a path to, for use outside Spark."""
    hadoop_fs, hadoop_path = _locate(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_glob_pattern(uri: str) -> str:
    """Decode a URI and escape its glob characters so Spark's readers match only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def to_arrow_uri(uri: str) -> str:
    """Replace the scheme of a Hadoop URI with its Arrow equivalent."""
    scheme, _, rest = uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def to_arrow_uri_column(uri_col: Column) -> Column:
    """Convert a column of Hadoop URIs to Arrow URIs; see ``to_arrow_uri``."""
    for hadoop_scheme, arrow_scheme in _ARROW_SCHEMES.items():
        uri_col = F.regexp_replace(uri_col, f"^{hadoop_scheme}:", f"{arrow_scheme}:")
    return uri_col


def arrow_reaches(uri: str) -> bool:
    """Return whether PyArrow can access the file or directory at a Hadoop URI."""
    try:
        arrow_fs, path = fs.FileSystem.from_uri(to_arrow_uri(uri))
        return arrow_fs.get_file_info(path).type != fs.FileType.NotFound
    except (ArrowException, OSError):
        return False


def commit_options() -> dict[str, str]:
    """Return writer options for a unique staging directory and a ``_SUCCESS`` marker.

    With the default staging directory, the committer would also publish the completed tasks of a
    killed job, duplicating the rows that this write has just recomputed.
    """
    return {
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31)),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    hadoop_fs, hadoop_path = _locate(spark, pattern)
    statuses = hadoop_fs.globStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    if not paths:
        return []
    # Fetch all paths as one string, since a JVM round trip takes longer than listing an entry.
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return path_seq.mkString("\0").split("\0")


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains any entry that Spark does not treat as hidden."""
    hadoop_fs, hadoop_path = _locate(spark, f"{folder}/[^_.]*")
    return bool(hadoop_fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _locate(spark, path)
    return hadoop_fs.isFile(hadoop_path)


def ensure_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    hadoop_fs, hadoop_path = _locate(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)


def discover_partition_columns(spark: SparkSession, folder: str) -> list[str] | None:
    """Return the partition columns in the first data file's path, or None if there are no files."""
    hadoop_fs, hadoop_path = _locate(spark, folder)
    for status in (
        hadoop_fs.listStatus(hadoop_path) if hadoop_fs.exists(hadoop_path) else []
    ):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isFile():
            return []
        if (
            subpartition_cols := discover_partition_columns(spark, f"{folder}/{name}")
        ) is not None:
            return [name.partition("=")[0], *subpartition_cols]
    return None


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    hadoop_fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}")
    with closing(hadoop_fs.create(temp_path)) as output_stream:
        output_stream.write(text.encode())
    if hadoop_fs.exists(hadoop_path) or not hadoop_fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str:
    hadoop_fs, hadoop_path = _locate(spark, path)
    with closing(hadoop_fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


@contextmanager
def own_folder(spark: SparkSession, folder: str) -> Iterator[None]:
    """Create a temporary directory, which must not already exist, and delete it on exit."""
    hadoop_fs, hadoop_path = _locate(spark, folder)
    if hadoop_fs.exists(hadoop_path):
        raise FileExistsError(folder)
    hadoop_fs.mkdirs(hadoop_path)
    try:
        yield
    finally:
        hadoop_fs.delete(hadoop_path, True)


@contextmanager
def lock(
    spark: SparkSession, folder: str, wait_seconds: float, lease_seconds: float = 120
) -> Iterator[None]:
    """Hold an exclusive lock backed by a lease file in ``folder``.

    Each writer creates its lease file before checking for others, so simultaneous writers detect
    each other and both back off. The holder renews its lease in the background. A killed process
    leaves a stale file that is ignored once its lease expires; see ``assert_locks_held`` for a
    process that only stalled.
    """
    lease = _LockLease(spark, folder, lease_seconds)
    deadline = time.monotonic() + wait_seconds
    released = threading.Event()
    while not lease.take():
        if time.monotonic() >= deadline:
            raise LockTimeout(f"another writer holds {folder}")
        time.sleep(random.uniform(0.1, 0.5))

    def renew_until_released():
        while not released.wait(lease_seconds / 6):
            lease.renew()

    with ThreadPoolExecutor(1) as pool:
        renewal_future = pool.submit(renew_until_released)
        token = _HELD_LEASES.set((*_HELD_LEASES.get(), lease))
        try:
            yield
        finally:
            _HELD_LEASES.reset(token)
            released.set()
            renewal_future.result()
            lease.withdraw()


def assert_locks_held() -> None:
    """Raise ``LockLost`` unless the caller has held all of its locks continuously."""
    for lease in _HELD_LEASES.get():
        if not lease.renew():
            raise LockLost(f"the lease on {lease.folder} ran out")


class _LockLease:
    """A writer's lease file in a lock directory. Expiry is based on the file system's clock."""

    def __init__(self, spark: SparkSession, folder: str, lease_seconds: float):
        self.folder = folder
        self._lease_ms = lease_seconds * 1000
        self._store, self._path = _locate(spark, f"{folder}/{uuid4().hex}")
        self._renewed_at = None
        self._renewing = threading.Lock()

    def take(self) -> bool:
        """Try to acquire the lock: create the lease file, then delete it if another is active."""
        self._renewed_at = self._touch()
        lease_statuses = self._store.listStatus(self._path.getParent())
        expiry_cutoff = self._renewed_at - self._lease_ms
        if (
            sum(
                status.getModificationTime() > expiry_cutoff
                for status in lease_statuses
            )
            > 1
        ):
            self.withdraw()
        return self._renewed_at is not None

    def renew(self) -> bool:
        """Extend the lease. An expired lease cannot be renewed, even if the lock is now free."""
        with self._renewing:
            if self._renewed_at is not None:
                previous_renewed_at, self._renewed_at = self._renewed_at, self._touch()
                if self._renewed_at - previous_renewed_at >= self._lease_ms:
                    self.withdraw()
            return self._renewed_at is not None

    def withdraw(self) -> None:
        self._renewed_at = None
        self._store.delete(self._path, False)

    def _touch(self) -> int:
        self._store.create(self._path).close()
        return self._store.getFileStatus(self._path).getModificationTime()


_HELD_LEASES: ContextVar[tuple[_LockLease, ...]] = ContextVar("held_claims", default=())
