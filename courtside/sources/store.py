"""Keyed tables kept as versioned Parquet folders.

Parquet cannot be updated in place, and a table cannot be overwritten while a
plan still reads it. Each write therefore goes to a new version folder
``<root>/<table>/v<number>``; Spark's job commit writes ``_SUCCESS`` last, and
readers only see the newest version that has it, so a write is atomic and a
failed write leaves the previous version current. A table with no version yet
falls back to its seed: the Parquet file it started from.

Version numbers can be tied to a streaming batch id, so a replayed batch
finds its version already committed and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder a job created earlier in the same run (never an input)."""
    fs, jpath, _ = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files of a folder."""
    fs, jpath, _ = _fs_and_path(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


class TableStore:
    """Versioned tables under ``root``, with optional read-only seed files."""

    def __init__(self, spark: SparkSession, root: str,
                 seeds: dict[str, str] | None = None,
                 schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self.schemas = dict(schemas or {})

    def _versions(self, name: str) -> list[int]:
        fs, jpath, jvm = _fs_and_path(self.spark, f"{self.root}/{name}")
        if not fs.exists(jpath):
            return []
        done = []
        for status in fs.listStatus(jpath):
            folder = status.getPath().getName()
            if not (status.isDirectory() and folder.startswith("v") and folder[1:].isdigit()):
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(folder[1:]))
        return sorted(done)

    def current_version(self, name: str) -> int | None:
        versions = self._versions(name)
        return versions[-1] if versions else None

    def has_version(self, name: str, version: int) -> bool:
        return path_exists(self.spark, f"{self.path_of(name, version)}/_SUCCESS")

    def exists(self, name: str) -> bool:
        if self.current_version(name) is not None:
            return True
        seed = self.seeds.get(name)
        return seed is not None and path_exists(self.spark, seed)

    def path_of(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:012d}"

    def read(self, name: str) -> DataFrame:
        """The newest committed version, else the seed file."""
        version = self.current_version(name)
        path = self.path_of(name, version) if version is not None else self.seeds.get(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version and no seed")
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader.parquet(path)

    def read_version(self, name: str, version: int, last: int | None = None) -> DataFrame:
        """One committed version of a table, or the rows of all from ``version`` to ``last``."""
        wanted = range(version, (version if last is None else last) + 1)
        for number in wanted:
            if not self.has_version(name, number):
                raise FileNotFoundError(f"table {name!r} has no committed version {number}")
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader.parquet(*[self.path_of(name, number) for number in wanted])

    def write(self, name: str, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version and return its number.

        With an explicit ``version`` that is already committed, nothing is
        written: the call is a replay of a finished write.
        """
        if version is None:
            current = self.current_version(name)
            version = 0 if current is None else current + 1
        elif self.has_version(name, version):
            return version
        df.write.mode("overwrite").parquet(self.path_of(name, version))
        return version
