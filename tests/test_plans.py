"""The stored-stage evaluation, resuming, score upserts and the live backend path."""

import sys

import pytest
from pyspark.sql import functions as F

from arbiter.operators import status
from arbiter.plans.upsert import ScoresStore
from arbiter.schemas import REPLY_COLUMNS
from arbiter.tables import read_tables
from tests.helpers import rows_of


class CountedClient:
    """Writes down each call, and breaks its task at the thirtieth."""

    def __init__(self, folder):
        self.folder = folder

    def complete(self, request):
        user = request["messages"][-1]["content"]
        with open(f"{self.folder}/calls", "a") as f:
            f.write(user + "\n")
        with open(f"{self.folder}/calls") as f:
            if len(f.readlines()) == 30:
                raise SystemExit("made-up crash of a task")
        return user


def test_upsert_matches_whole_evaluation(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    t = read_tables(spark, folder)
    s = ScoresStore(spark, f"{scratch}/store", t.runs, t.records)
    bucket = F.pmod(F.xxhash64("reply_id"), F.lit(3))
    for b in (1, 2, 0, 2):
        s.merge(t.replies.where(bucket == b))
    want = rows_of(status.scores(status.record_outcomes(t.runs, t.records, t.replies)))
    assert rows_of(s.scores()) == want
    reopened = ScoresStore(spark, f"{scratch}/store", t.runs, t.records)
    assert rows_of(reopened.scores()) == want
    assert reopened.replies().count() == t.replies.select("reply_id").distinct().count()
    assert set(reopened.replies().columns) == set(REPLY_COLUMNS)
