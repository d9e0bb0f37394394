"""Tables that jobs extend or change in place: batches written once, and slices replaced as a whole.

Both survive a stop at any point: data goes to new folders, and readers see it once it is whole.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.session import remove_folder

SLICE = "slice"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or nothing before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_batch(rows: DataFrame, path: str, batch: int) -> DataFrame:
    """Add ``rows`` to the table at ``path`` as its batch ``batch`` and return them as stored.

    A batch that is there already stays as it is, so a job may repeat its last batch after a stop. A
    batch appears by the renaming of one folder, whole or not at all; one without rows leaves no trace.
    """
    spark, folder = rows.sparkSession, os.path.join(path, f"batch={batch}")
    if read_if_present(spark, folder) is None:
        numbered = rows.withColumn("batch", F.lit(batch))
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)
    if read_if_present(spark, folder) is None:
        return spark.createDataFrame([], rows.schema)
    return spark.read.schema(rows.schema).parquet(folder)


def read_batches(spark: SparkSession, path: str, schema: str, before: int = 2**31 - 1) -> DataFrame:
    """The rows of the batches with numbers below ``before``, none if there are no such batches."""
    found = read_if_present(spark, path)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch INT").parquet(path).where(F.col("batch") < before).drop("batch")


def read_last_batch(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """The rows of the last batch with a number below ``before``, none if there is no such batch."""
    found = read_if_present(spark, path)
    last = None if found is None else found.where(F.col("batch") < before).agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, f"batch={last}"))


@dataclass
class SlicedTable:
    """A table of intervals in slices of time. A change writes new versions of the slices it touches.

    A row belongs to the slice of its ``start``. ``slices`` under the folder says which version of each
    slice counts and up to which time its rows reach; the entry with the largest ``number`` decides, and all
    entries of one change are one small file. Replaced versions are removed one change later, so that
    readers can finish, if this object wrote them; others stay.
    """

    spark: SparkSession
    folder: str
    schema: str
    width_us: int
    start: str = "start_us"
    end: str = "end_us"
    written: dict[int, str] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)

    def _current(self) -> dict[int, tuple[int, str, int | None]]:
        """By slice: number, version and the end of its last interval; one entry per slice."""
        entries = read_if_present(self.spark, os.path.join(self.folder, "slices"))
        if entries is None:
            return {}
        last = entries.groupBy(SLICE).agg(F.max(F.struct("number", "version", "reach")).alias("last"))
        return {r[SLICE]: tuple(r.last) for r in last.collect()}

    def slices_near(self, ranges: Iterable[tuple[int, int]]) -> list[int]:
        """Stored slices with an interval that may meet one of the time ranges."""
        ranges = list(ranges)
        found = {s: (s * self.width_us, reach) for s, (_, _, reach) in self._current().items() if reach is not None}
        return sorted(s for s, (low, reach) in found.items() if any(low <= b and a <= reach for a, b in ranges))

    def read(self, slices: Iterable[int] | None = None) -> DataFrame:
        """The rows of some slices, or of all."""
        current = self._current()
        wanted = current if slices is None else [s for s in slices if s in current]
        folders = [self._path(current[s][1], s) for s in wanted if current[s][2] is not None]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _path(self, version: str, number: int) -> str:
        return os.path.join(self.folder, "rows", version, f"{SLICE}={number}")

    def replace(self, slices: Iterable[int], rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of ``slices``. Their own slices must be among these or new."""
        version, current = uuid.uuid4().hex, self._current()
        number = max((n for n, _, _ in current.values()), default=-1) + 1
        place = F.floor(F.col(self.start) / self.width_us).cast("int")
        path = os.path.join(self.folder, "rows", version)
        rows.withColumn(SLICE, place).write.partitionBy(SLICE).parquet(path)
        stored = read_if_present(self.spark, path)
        reach = {} if stored is None else {r[0]: r[1] for r in stored.groupBy(SLICE).agg(F.max(self.end)).collect()}
        entries = [(number, s, version, reach.get(s)) for s in sorted({*slices, *reach})]
        if entries:
            entries_ = self.spark.createDataFrame(entries, f"number BIGINT, {SLICE} INT, version STRING, reach BIGINT")
            entries_.coalesce(1).write.mode("append").parquet(os.path.join(self.folder, "slices"))
        for folder in self.replaced:
            remove_folder(self.spark, folder)
        self.replaced = [self.written.pop(s) for _, s, _, _ in entries if s in self.written]
        self.written.update({s: self._path(version, s) for s in reach})
