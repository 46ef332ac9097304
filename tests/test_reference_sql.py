"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime
import math

import duckdb
import pytest

from arbiter.operators import calls, records, replies, reports, rubric, runs
from arbiter.plans import jobs
from arbiter.tables import TABLE_NAMES

CASES = {
    "extract_question": records.EXTRACT_QUESTION_SQL,
    "extract_instructions": records.EXTRACT_INSTRUCTIONS_SQL,
    "extract_full_message": records.EXTRACT_FULL_MESSAGE_SQL,
    "extract_context_chunks": records.EXTRACT_CONTEXT_CHUNKS_SQL,
    "extract_prior_answer": records.EXTRACT_PRIOR_ANSWER_SQL,
    "extract_reference_answer": records.EXTRACT_REFERENCE_ANSWER_SQL,
    "limit_records": records.LIMITED_RECORDS_SQL,
    "duplicate_records": records.DUPLICATE_LINES_SQL,
    "top_questions": records.TOP_QUESTIONS_SQL,
    "section_coverage": records.SECTION_COVERAGE_SQL,
    "latest_replies": replies.FINAL_REPLIES_SQL,
    "failure_rate_by_deployment": calls.FAILURE_RATES_SQL,
    "daily_call_volume": calls.DAILY_CALLS_SQL,
    "late_replies": calls.LATE_REPLIES_SQL,
    "validate_runs": runs.RUN_CHECKS_SQL,
    "rubric_score": rubric.RUBRIC_SCORE_SQL,
    "run_throughput": calls.RUN_THROUGHPUT_SQL,
    "load_records": records.LOADED_RECORDS_SQL,
    "shared_prompt": records.SHARED_PROMPT_SQL,
    "validate_records": records.RECORD_CHECKS_SQL,
    "table_shape": reports.TABLE_SHAPE_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def store(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, store, name):
    folder, con = store
    df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    res = con.execute(CASES[name])
    cols = [d[0] for d in res.description]
    assert cols == df.columns
    want = sorted((tuple(_norm(v) for v in row) for row in res.fetchall()), key=repr)
    assert got == want
