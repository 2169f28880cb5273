"""Parquet tables cut into parts, of which a change rewrites only those it touches.

A part holds the rows whose key has one hash.  Every change has a version number.  It
writes the touched parts anew below that version and, at the end, one small file that
makes them the current ones; until then readers see the table as it was.  A change that
failed is simply made again under the same version: it starts from the versions before
it and replaces its own files, so the result is the same.

Parts that are no longer current stay on disk until someone deletes them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CURRENT = "part INT, version INT, rows BIGINT, parts INT"


@dataclass(frozen=True)
class PartTable:
    """The table at ``path`` with ``schema``, in ``parts`` parts by the hash of the column ``key``."""

    path: str
    schema: StructType
    key: str
    parts: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema: StructType, key: str, parts: int | None = None) -> PartTable:
        """The table at ``path``, which need not exist yet.

        A new table gets ``parts`` parts, by default as many as the session's shuffles have; one
        should hold about a gigabyte at most.  The number stays with the table.
        """
        written = _versions(spark, path)
        known = written.first() if written is not None else None
        return cls(path, schema, key, known["parts"] if known else parts or int(spark.conf.get("spark.sql.shuffle.partitions")))

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """The parts that hold some keys: at most ``parts`` numbers."""
        return [row.part for row in keys.select(self.part().alias("part")).distinct().collect()]

    def next_version(self, spark: SparkSession) -> int:
        return max(self._current(spark, None).values(), default=(-1, 0))[0] + 1

    def read(self, spark: SparkSession, before: int | None = None, parts: Iterable[int] | None = None) -> DataFrame:
        """The current rows, or those before a version, of all parts or some."""
        current = self._current(spark, before)
        chosen = current if parts is None else set(parts) & current.keys()
        paths = [f"{self.path}/rows/version={current[part][0]}/part={part}" for part in sorted(chosen) if current[part][1]]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def replace(self, keys: DataFrame, rows: DataFrame, version: int) -> None:
        """Delete the rows of ``keys`` and add ``rows``, whose keys must be among them."""
        spark = keys.sparkSession
        # Equal keys have equal hashes only if they are of one type.
        keys = keys.select(F.col(self.key).cast(self.schema[self.key].dataType))
        rows = rows.select(*(F.col(field.name).cast(field.dataType) for field in self.schema))
        touched = self.touched(keys)
        if not touched:
            return
        kept = self.read(spark, version, touched).join(keys, self.key, "left_anti")
        new = kept.select(*self.schema.names).unionByName(rows).withColumn("part", self.part())
        self.write(new.hint("rebalance", "part"), version, touched)

    def write(self, rows: DataFrame, version: int, touched: Iterable[int] | None = None) -> None:
        """Make ``rows``, which have their ``part``, all the rows of the ``touched`` parts, by default of those they lie in.

        Columns that the table does not have are kept beside the others, for :meth:`written`.
        """
        spark = rows.sparkSession
        folder = self._folder(version)
        rows.write.partitionBy("part").mode("overwrite").parquet(folder)
        # A part without rows has no folder.
        written = spark.read.schema(StructType([*self.schema.fields]).add("part", "integer")).parquet(folder).groupBy("part").count()
        counts = {row["part"]: row["count"] for row in written.collect()}
        touched = counts if touched is None else touched
        if touched:
            current = spark.createDataFrame([(part, version, counts.get(part, 0), self.parts) for part in touched], CURRENT)
            current.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/current/{version}")

    def written(self, spark: SparkSession, version: int, schema: StructType) -> DataFrame:
        """The rows that a version wrote, with other columns than the table's if they were kept."""
        return spark.read.schema(schema).parquet(self._folder(version)).select(*schema.names)

    def not_written(self, spark: SparkSession, version: int) -> DataFrame:
        """The rows that were current at a version in parts that it did not write."""
        current = self._current(spark, version + 1)
        return self.read(spark, version + 1, [part for part, (latest, _) in current.items() if latest != version])

    def _folder(self, version: int) -> str:
        return f"{self.path}/rows/version={version}"

    def exists(self, spark: SparkSession, before: int | None = None) -> bool:
        """Whether the table has any rows, or had before a version."""
        return any(rows for _, rows in self._current(spark, before).values())

    def _current(self, spark: SparkSession, before: int | None) -> dict[int, tuple[int, int]]:
        """Each part's latest version and number of rows."""
        versions = None if before == 0 else _versions(spark, self.path)
        if versions is None:
            return {}
        if before is not None:
            versions = versions.where(F.col("version") < before)
        latest = versions.groupBy("part").agg(F.max(F.struct("version", "rows")).alias("latest"))
        return {row.part: tuple(row.latest) for row in latest.collect()}


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    """One row for each part and version, or nothing if the table does not exist."""
    try:
        return spark.read.schema(CURRENT).parquet(f"{path}/current/*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
