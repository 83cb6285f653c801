"""Directory operations and atomic writes on any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Folder:
    """A path on the Hadoop file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def create(self) -> Folder:
        self._files.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def count(self) -> int:
        """Return the number of entries, including hidden ones."""
        return len(self._files.listStatus(self._hadoop_path)) if self.exists() else 0

    def make_private(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subdirectory without creating it on the file system."""
        return ManagedFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves to the same location outside the JVM."""
        return self._files.makeQualified(self._hadoop_path).toUri().toString()

    @contextmanager
    def staging(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging directory. It is renamed to subdirectory ``name`` on success and deleted on error."""
        staging_dir = self.make_private("_staging")
        try:
            yield staging_dir
            staging_dir.move_to(self / name)
        except Exception:
            staging_dir.remove()
            raise

    def write_once(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        empty_partitions: Iterable[str] = (),
    ) -> ManagedFolder | None:
        """Write ``df`` to the subdirectory ``name``, or return None if it already exists.

        Files are written to a hidden staging directory and committed with a single rename. The write is
        atomic and idempotent: readers see all files or none, and retrying after a failure adds no duplicates.
        """
        if (self / name).exists():
            return None
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        with self.staging(name) as staging_dir:
            writer.parquet(staging_dir.path)
            for value in empty_partitions:
                (staging_dir / f"{partition_by}={value}").create()
        return ManagedFolder(self.spark, f"{self.path}/{name}")

    def read(self, schema: str | StructType) -> DataFrame:
        """Recursively read all Parquet files in this directory, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )


class ManagedFolder(Folder):
    """A directory created by this process. Only these directories are ever moved or deleted."""

    def move_to(self, target: Folder) -> ManagedFolder:
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"could not create {target.path}; is another writer running?"
            )
        return ManagedFolder(self.spark, target.path)

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path)


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser recognises as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(null_columns).limit(0)
