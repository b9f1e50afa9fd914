"""Tables stored by day, of which only days that changed are written again.

Nothing is overwritten: every update writes its days to a new version folder,
and a small log names the version that holds each day.  It is written last, so
readers see an update whole or not at all, and a run that dies leaves the table
as it was.  A store has one writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a day


class StoredDay(NamedTuple):
    """Where a day's rows lie, how many they are, and a checksum that ignores their order."""

    version: str
    n_rows: int
    checksum: str


class DailyStore:
    """One table under ``root``, partitioned by its date column ``day``."""

    def __init__(self, spark: SparkSession, root: str, day: str = "date"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.day = day

    def days(self) -> dict[_dt.date | None, StoredDay]:
        """The stored days.  There are as many entries as days in the calendar, so the driver holds them."""
        try:
            log = self.spark.read.parquet(f"{self.root}/days")
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        newest = log.groupBy("day").agg(F.max(F.struct("version", "n_rows", "checksum")).alias("last")).collect()
        return {r.day: StoredDay(r.last.version, r.last.n_rows, r.last.checksum) for r in newest if r.last.n_rows}

    def read(self, schema: T.StructType, days: Collection[_dt.date | None] | None = None) -> DataFrame:
        """The stored rows of the given days (default all), with the columns of ``schema``.

        Only the folders of those days are opened, and a filter on the day
        column prunes the rest, too.
        """
        held = {day: entry for day, entry in self.days().items() if days is None or day in days}
        if not held:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/rows/version={e.version}/{self.day}={d or NO_DAY}" for d, e in held.items()]
        versioned = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        stored = self.spark.read.schema(versioned).option("basePath", f"{self.root}/rows").parquet(*paths)
        return stored.select(schema.names)

    def update(self, rows: DataFrame, days: Collection[_dt.date | None] | None = None) -> list[_dt.date | None]:
        """Make the stored table equal ``rows`` and return the days that were written or emptied.

        With ``days``, ``rows`` holds those days only and all others stay.  Days
        are compared by row count and checksum first, so one pass over ``rows``
        finds the changed ones and a second, filtered by day, writes them.
        """
        others = [c for c in rows.columns if c != self.day]
        found = rows.groupBy(F.col(self.day).alias("day")).agg(
            F.count("*").alias("n_rows"), F.sum(F.xxhash64(*others).cast("decimal(38,0)")).cast("string").alias("checksum")).collect()
        new = {r.day: (r.n_rows, r.checksum) for r in found}
        old = {day: entry for day, entry in self.days().items() if days is None or day in days}
        changed = [day for day, entry in new.items() if day not in old or old[day][1:] != entry]
        gone = [day for day in old if day not in new]
        if not changed and not gone:
            return []
        version = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        if changed:
            picked = rows if len(changed) == len(new) else rows.where(self._on(changed))
            # Gathers each day in few files and splits a day that is too large for one task.
            gathered = picked.hint("rebalance", F.col(self.day))
            gathered.write.partitionBy(self.day).parquet(f"{self.root}/rows/version={version}")
        entries = [(day, version, *new.get(day, (0, ""))) for day in [*changed, *gone]]
        log = self.spark.createDataFrame(entries, "day date, version string, n_rows long, checksum string")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/days")
        return [*changed, *gone]

    def _on(self, days: Iterable[_dt.date | None]) -> Column:
        known = F.col(self.day).isin([day for day in days if day])
        return known | F.col(self.day).isNull() if None in days else known
