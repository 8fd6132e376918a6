"""Manage folders on the cluster's shared file system."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="ballotmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out: str | None, job_name: str) -> str:
    """Return ``out`` if given, otherwise a unique path for this run under the shared folder."""
    folder = (
        str(out).rstrip("/")
        if out
        else f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it when the ``with`` block exits."""
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    scratch_path = SharedPath(spark, folder)
    scratch_path._files.mkdirs(scratch_path._path)
    try:
        yield folder
    finally:
        scratch_path._files.delete(scratch_path._path, True)


class SharedPath:
    """A minimal Hadoop FileSystem wrapper for a path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists():
            return None
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file."""
        with closing(self._files.create(self._path)) as stream:
            stream.write(text.encode())

    def signature(self) -> tuple[int, int, int]:
        """Return the file count, size in bytes and modification time, to detect appends and overwrites."""
        summary = self._files.getContentSummary(self._path)
        return (
            summary.getFileCount(),
            summary.getLength(),
            self._files.getFileStatus(self._path).getModificationTime(),
        )
