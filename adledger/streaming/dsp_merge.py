"""The DSP feed merged into the master as a stream of pulls.

Each micro-batch is filtered to current rows inside the look-back and
reduced to the newest row per key, then merged into the *state*: the master's
look-back window plus inserted keys, each row carrying the version (gmail_dt,
pull date, other columns) of the source row that last wrote it.  A key's
metrics change only for a version greater than or equal to the stored one, so
pulls may arrive in any order and any split, and the drained stream equals the
batch merge of the whole feed.

The state is stored by day.  A batch reads and writes only the days that its
rows belong to; days that no pull has touched are still the master's own.

Exactly-once: the stream's checkpoint records which pulls were consumed.  A
batch replayed after a failure merges the same rows once more, which by the
version guard changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import load
from adledger.operators.joins import computed_once
from adledger.sources.daily import DailyStore
from adledger.sources.schemas import DSP_FEED

VERSION = "_version"
MASTER_OUTPUT = [m for _, m in load.KEY_MAP] + [
    "media_cost", "impressions", "clicks", "video_audio_plays", "video_views", "video_audio_fully_played",
    "viewable_impressions",
]


def _versioned_candidates(batch: DataFrame, since: _dt.date) -> DataFrame:
    newest = load.newest_per_key(load.current_pull_rows(batch, since))
    rest = [c for c in newest.columns if c not in load.FEED_KEYS and c not in load.VERSION_ORDER]
    return newest.withColumn(VERSION, F.struct(*[F.col(c) for c in load.VERSION_ORDER + rest]))


def initial_state(master: DataFrame, since: _dt.date, version_type: str) -> DataFrame:
    """The master's look-back window, with no version (any source row may overwrite it)."""
    return master.filter(F.col("date") >= F.lit(since)).withColumn(VERSION, F.lit(None).cast(version_type))


def merge_batch(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge one batch's newest rows into the state under the version guard.

    State rows take a left join to the candidates, one row per key, so Spark can
    split a key with many copies.  Candidates that match no row are added.
    """
    source = candidates.select(
        *[F.col(f).alias(f"_s_{m}") for f, m in load.KEY_MAP],
        *[F.col(f).alias(f"_s_{m}") for f, m in load.METRIC_MAP],
        F.col(VERSION).alias(f"_s_{VERSION}"),
    )
    same = reduce(lambda a, b: a & b, [state[m].eqNullSafe(source[f"_s_{m}"]) for _, m in load.KEY_MAP])
    written = [*[m for _, m in load.METRIC_MAP], VERSION]
    found = F.col(f"_s_{VERSION}")
    newer = found.isNotNull() & (F.col(VERSION).isNull() | (found >= F.col(VERSION)))
    updated = state.join(source, same, "left").select(*[
        F.when(newer, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in written else F.col(c)
        for c in state.columns
    ])
    held = {c: F.col(f"_s_{c}") for c in [*[m for _, m in load.KEY_MAP], *written]}
    added = source.join(state, same, "left_anti").select(*[
        held.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in state.schema
    ])
    return updated.unionByName(added)


class StreamMerge:
    """Folder layout and the per-batch function of one streaming merge."""

    def __init__(self, spark: SparkSession, master: DataFrame, root: str, as_of, days: int = load.LOOKBACK_DAYS):
        self.spark = spark
        self.master = master
        self.root = root.rstrip("/")
        self.since = load.window_start(as_of, days)
        self.store = DailyStore(spark, f"{self.root}/state")
        schema = spark.createDataFrame([], DSP_FEED)
        self.version_type = _versioned_candidates(schema, self.since).schema[VERSION].dataType.simpleString()

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint"

    def state(self, days: Collection[_dt.date] | None = None) -> DataFrame:
        """The look-back window as merged so far, for the given days or all."""
        own = initial_state(self.master, self.since, self.version_type)
        stored = list(self.store.days())
        if days is not None:
            own = own.where(F.col("date").isin(list(days)))
        return own.where(~F.col("date").isin(stored)).unionByName(self.store.read(own.schema, days))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        candidates = computed_once(_versioned_candidates(batch, self.since))
        days = [r.day for r in candidates.select("day").distinct().collect()]  # no more than the look-back has
        if days:
            self.store.update(computed_once(merge_batch(self.state(days), candidates)), days)

    def run(self, feed_dir: str, file_glob: str = "*.parquet", files_per_batch: int = 1) -> None:
        """Drain all pulls available now in ``feed_dir`` (files matching ``file_glob``),
        ``files_per_batch`` files per micro-batch."""
        stream = (
            self.spark.readStream.schema(DSP_FEED)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", file_glob)
            .parquet(feed_dir)
        )
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def result(self) -> DataFrame:
        """The merged master: rows before the look-back unchanged, plus the final state."""
        date = F.col("date")
        old = self.master.filter((date < F.lit(self.since)) | date.isNull())
        return old.unionByName(self.state().drop(VERSION)).select(MASTER_OUTPUT)
