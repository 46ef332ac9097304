"""Streaming jobs over small files of made-up replies."""

import json
from datetime import datetime

from arbiter.schemas import REPLIES
from arbiter.storage import committed_versions
from arbiter.streaming import replies as jobs


def _files(spark, folder, rows):
    """One file per reply; ``rows`` hold (reply id, record, stage, content)."""
    for reply_id, record, stage, content in rows:
        at = datetime(2024, 1, 1, 0, reply_id)
        spark.createDataFrame([(reply_id, 1, record, stage, 5, 1, at, at, True, content, None, 10)], REPLIES).coalesce(1).write.mode("append").parquet(folder)


def test_small_files_share_a_batch(spark, scratch):
    good, bad = json.dumps({"answer": "yes"}), "not json"
    _files(spark, f"{scratch}/in", [(1, 0, "base", good), (2, 0, "judge", bad), (2, 0, "judge", bad), (3, 1, "base", bad)])
    valid, dead = f"{scratch}/valid", f"{scratch}/dead"
    jobs.quarantine_replies(jobs.read_reply_stream(spark, f"{scratch}/in"), valid, dead, f"{scratch}/checkpoint")
    assert committed_versions(spark, dead, "batch") == [0]
    assert [r.reply_id for r in spark.read.parquet(valid).collect()] == [1]
    assert sorted((r.reply_id, r.error.startswith("Evaluation JSON error: ")) for r in spark.read.parquet(dead).collect()) == [(2, True), (3, False)]


def test_progress_over_batches_with_late_and_repeated_replies(spark, scratch):
    good = json.dumps({"answer": "yes"})
    first = [(1, 0, "base", good), (2, 1, "fine_tuned", good), (3, 0, "judge", None), (2, 1, "fine_tuned", good)]
    later = [(9, 0, "fine_tuned", good), (2, 1, "fine_tuned", good), (4, 0, "judge", good), (5, 0, "judge", good), (6, 0, "base", good)]
    seen = []
    for rows in (first, later):
        _files(spark, f"{scratch}/in", rows)
        jobs.track_progress(jobs.read_reply_stream(spark, f"{scratch}/in"), f"{scratch}/progress", f"{scratch}/checkpoint")
        seen.append([tuple(r) for r in jobs.latest_snapshot(spark, f"{scratch}/progress", jobs.PROGRESS).collect()])
    assert seen == [[(1, 3, 0, 0, datetime(2024, 1, 1, 0, 3))], [(1, 7, 1, 1, datetime(2024, 1, 1, 0, 9))]]
    assert committed_versions(spark, f"{scratch}/progress", "batch") == [0, 1]
