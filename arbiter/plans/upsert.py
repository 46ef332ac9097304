"""Merging newly arrived replies into a stored scores table.

The store keeps two tables below one folder:

* ``replies``: every distinct reply seen so far, appended per merge (a reply id
  already stored is never added again);
* ``scores/v=<n>``: snapshot ``n`` of the scores table, one row per
  (run_id, record_index) whose status is ``ok``.

A merge appends the batch's new replies, re-evaluates only the records the
batch touches (from all their stored replies, so the latest final reply wins
whatever the arrival order), and writes the next snapshot: untouched rows are
kept, touched records are replaced by their new verdict or removed when they
are no longer ``ok``. Merging the same batch again changes nothing. Nothing stored is
ever deleted: every merge adds a new snapshot, and readers take the newest
committed one.

Parquet has no MERGE statement, so each snapshot is written whole; with a
table format that has one (Delta Lake, Iceberg) the same keyed merge applies
in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbiter.operators import records, status
from arbiter.operators.replies import final_replies
from arbiter.schemas import REPLIES, REPLY_COLUMNS, SCORES
from arbiter.storage import committed_versions, exists, next_version

KEY = ["run_id", "record_index"]


class ScoresStore:
    def __init__(self, spark: SparkSession, folder: str, runs: DataFrame, records_df: DataFrame):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.taken = records.taken_records(runs, records_df).select(*KEY)
        self.version = self._latest_version()

    # storage --------------------------------------------------------------
    def _latest_version(self) -> int:
        return max(committed_versions(self.spark, f"{self.folder}/scores", "v"), default=-1)

    def replies(self) -> DataFrame:
        path = f"{self.folder}/replies"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], REPLIES)
        return self.spark.read.schema(REPLIES).parquet(path)

    def scores(self) -> DataFrame:
        if self.version < 0:
            return self.spark.createDataFrame([], SCORES)
        return self.spark.read.schema(SCORES).parquet(f"{self.folder}/scores/v={self.version}")

    # merging --------------------------------------------------------------
    def merge(self, batch: DataFrame) -> None:
        stored = self.replies()
        fresh = batch.select(*REPLY_COLUMNS).dropDuplicates(["reply_id"]).join(
            stored.select("reply_id"), "reply_id", "left_anti"
        )
        fresh.write.mode("append").parquet(f"{self.folder}/replies")
        touched = batch.select(*KEY).distinct()
        all_replies = self.replies()
        mine = all_replies.join(touched, KEY, "left_semi")
        taken = self.taken.join(touched, KEY, "left_semi")
        outcomes = status.outcomes_from_results(taken, final_replies(mine))
        updated = status.scores(outcomes)
        kept = self.scores().join(touched, KEY, "left_anti")
        nxt = kept.unionByName(updated).select(*[f.name for f in SCORES.fields])
        version = next_version(self.spark, f"{self.folder}/scores", "v")
        nxt.write.mode("errorifexists").parquet(f"{self.folder}/scores/v={version}")
        self.version = version
