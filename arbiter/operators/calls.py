"""Call-level reports over the stored replies: failures, latency, load, lateness
and the evaluation's call budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbiter.operators.replies import (
    RECORD_KEY, answer_outcome, decoded_final_replies, distinct_replies, judge_outcome,
)


def _names(deployments: DataFrame) -> DataFrame:
    # The endpoint list is fixed and tiny; broadcasting it is always safe.
    return F.broadcast(deployments.select("deployment_id", "deployment_name"))


def failure_rate_by_deployment(replies: DataFrame, deployments: DataFrame) -> DataFrame:
    d = distinct_replies(replies)
    g = d.groupBy("deployment_id", "stage").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(~F.col("success")).alias("n_failed"),
        F.count_if(F.col("success") & F.col("content").isNull()).alias("n_no_content"),
    )
    g = g.withColumn("failure_rate", F.col("n_failed") / F.col("n_calls"))
    return g.join(_names(deployments), "deployment_id", "left").select(
        "deployment_id", "deployment_name", "stage", "n_calls", "n_failed", "n_no_content", "failure_rate"
    )


def latency_percentiles(replies: DataFrame, deployments: DataFrame, accuracy: int = 10000) -> DataFrame:
    d = distinct_replies(replies).where(F.col("latency_ms").isNotNull())
    ps = F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))
    g = d.groupBy("deployment_id", "stage").agg(
        F.count(F.lit(1)).alias("n_calls"), F.percentile_approx("latency_ms", ps, accuracy).alias("p")
    )
    return g.join(_names(deployments), "deployment_id", "left").select(
        "deployment_id", "deployment_name", "stage", "n_calls",
        F.col("p")[0].cast("bigint").alias("p50"), F.col("p")[1].cast("bigint").alias("p95"),
        F.col("p")[2].cast("bigint").alias("p99"),
    )


def seconds_between(start: str, end: str) -> F.Column:
    """``end - start`` in seconds, fractions kept; works for zoned and zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1e6)


def lag_seconds() -> F.Column:
    return seconds_between("requested_at", "received_at")


def daily_call_volume(replies: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Calls per UTC day and endpoint, with copies, failures and late arrivals.

    Copies of a reply are collapsed per reply id first (partial aggregation), then
    the day totals are summed; a busy day never gathers its rows in one task.
    """
    day = F.to_date(F.col("requested_at"))
    per_reply = replies.groupBy(day.alias("day"), "deployment_id", "reply_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.bool_or(~F.col("success")).alias("failed"),
        F.bool_or(lag_seconds() > F.lit(float(late_after_seconds))).alias("late"),
    )
    g = per_reply.groupBy("day", "deployment_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if("failed").alias("n_failed"),
        F.count_if("late").alias("n_late"),
    )
    return g.select("day", "deployment_id", "n_rows", "n_calls", (F.col("n_rows") - F.col("n_calls")).alias("n_redelivered"),
                    "n_failed", "n_late")


def late_replies(replies: DataFrame, runs: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    d = distinct_replies(replies).join(runs.select("run_id", "ended_at"), "run_id", "left")
    after = F.coalesce(F.col("ended_at") < F.col("received_at"), F.lit(False))
    out = d.select("reply_id", "run_id", "record_index", "stage", lag_seconds().alias("lag_seconds"), after.alias("after_run_end"))
    return out.where((F.col("lag_seconds") > F.lit(float(late_after_seconds))) | F.col("after_run_end"))


BUDGET_ISSUES = ("over_budget", "retried", "judge_without_answers", "orphan")


def call_budget_check(replies: DataFrame, records: DataFrame, max_calls: int = 3) -> DataFrame:
    """Records whose stored calls break the evaluation's call invariants."""
    finals = decoded_final_replies(replies)
    ok = answer_outcome(F.col("success"), F.col("content"), F.col("decoded")) == "ok"
    answer_stage = F.col("stage").isin("fine_tuned", "base")
    per_record = finals.groupBy(*RECORD_KEY).agg(
        F.sum("n_attempts").alias("n_calls"),
        F.sum(F.when(answer_stage, F.col("n_attempts")).otherwise(0)).alias("n_answer_calls"),
        F.sum(F.when(F.col("stage") == "judge", F.col("n_attempts")).otherwise(0)).alias("n_judge_calls"),
        F.max("n_attempts").alias("max_attempts"),
        F.count_if((F.col("stage") == "fine_tuned") & ok).alias("ft_ok"),
        F.count_if((F.col("stage") == "base") & ok).alias("pv_ok"),
    )
    known = records.select(*RECORD_KEY).distinct().withColumn("known", F.lit(True))
    j = per_record.join(known, list(RECORD_KEY), "left")
    checks = {
        "over_budget": F.col("n_calls") > max_calls,
        "retried": F.col("max_attempts") > 1,
        "judge_without_answers": (F.col("n_judge_calls") > 0) & ((F.col("ft_ok") == 0) | (F.col("pv_ok") == 0)),
        "orphan": F.col("known").isNull(),
    }
    issues = F.filter(F.array(*[F.when(checks[k], F.lit(k)) for k in BUDGET_ISSUES]), lambda x: x.isNotNull())
    return j.select(
        *RECORD_KEY, F.col("n_calls").cast("bigint"), F.col("n_answer_calls").cast("bigint"),
        F.col("n_judge_calls").cast("bigint"), issues.alias("issues"),
    ).where(F.size("issues") > 0)


def reply_outcomes(outcomes: DataFrame) -> DataFrame:
    """Counts of final replies of taken records by stage and decoding outcome (one pass)."""
    items = []
    for stage, alias, fn in (("fine_tuned", "F", answer_outcome), ("base", "B", answer_outcome), ("judge", "J", judge_outcome)):
        c = F.col(alias)
        outcome = fn(c.getField("success"), c.getField("content"), c.getField("decoded"))
        items.append(F.when(c.isNotNull(), F.struct(F.lit(stage).alias("stage"), outcome.alias("outcome"))))
    rows = outcomes.select("run_id", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("r"))
    return rows.groupBy("run_id", F.col("r.stage").alias("stage"), F.col("r.outcome").alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )

def run_throughput(replies: DataFrame) -> DataFrame:
    """Per run: distinct calls, the span from first request to last arrival, calls and records
    per minute over that span, and the share of calls that failed."""
    d = distinct_replies(replies)
    per_run = d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(~F.col("success")).alias("n_failed"),
        F.min("requested_at").alias("first_request"),
        F.max("received_at").alias("last_arrival"),
    )
    records = d.select("run_id", "record_index").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("n_records"))
    j = per_run.join(records, "run_id", "inner")
    minutes = F.timestamp_diff("MICROSECOND", F.col("first_request"), F.col("last_arrival")) / F.lit(60e6)
    return j.select(
        "run_id", "n_records", "n_calls", "first_request", "last_arrival",
        minutes.alias("span_minutes"),
        F.try_divide(F.col("n_calls").cast("double"), minutes).alias("calls_per_minute"),
        F.try_divide(F.col("n_records").cast("double"), minutes).alias("records_per_minute"),
        (F.col("n_failed") / F.col("n_calls")).alias("error_rate"),
    )


def endpoint_load(replies: DataFrame) -> DataFrame:
    """Latency, failures and throughput of each endpoint by the number of its calls in flight.

    A call's load is itself and all other calls in flight when it is requested. Calls become changes of the number in
    flight, added up within each minute and then over the minutes, so no task orders all calls of an endpoint. Calls
    without a latency are left out; one without a request time has a load of 1.
    """
    d = distinct_replies(replies.select("reply_id", "deployment_id", "requested_at", "success", "latency_ms")).where("latency_ms is not null")
    # Microseconds since a fixed moment; a latency beyond 3,000 years would overflow them.
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("requested_at"))
    counted = d.select("deployment_id", at.alias("at"), F.least("latency_ms", F.lit(10**14)).alias("latency_ms"), "success").withColumn(
        "lasts", F.col("at").isNotNull() & (F.col("latency_ms") > 0))

    def change(at: F.Column, by: F.Column, calls: int) -> F.Column:
        return F.struct(at.alias("at"), by.alias("change"), F.lit(calls).alias("calls"))

    start = change(F.col("at"), F.col("lasts").cast("int"), 1)
    end = change(F.col("at") + F.col("latency_ms") * 1000, F.lit(-1), 0)
    changes = counted.select("deployment_id", "lasts", "success", "latency_ms", F.inline(F.when(F.col("lasts"), F.array(start, end)).otherwise(F.array(start))))
    asked = F.col("calls") == 1
    moments = changes.groupBy("deployment_id", F.floor(F.col("at") / 60_000_000).alias("minute"), "at", "lasts").agg(
        F.sum("change").alias("change"), F.sum("calls").alias("calls"), F.count_if(asked & ~F.col("success")).alias("failed"),
        F.sum(F.when(asked, F.col("latency_ms")).otherwise(0).cast("double")).alias("latency"))

    before = Window.partitionBy("deployment_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("deployment_id", "minute").agg(F.sum("change").alias("change")).select(
        F.col("deployment_id").alias("d"), F.col("minute").alias("m"), F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("deployment_id", "minute").orderBy("at"))
    loads = moments.withColumn("so_far", so_far).where("calls > 0").join(
        minutes, F.col("deployment_id").eqNullSafe(F.col("d")) & F.col("minute").eqNullSafe(F.col("m")))
    load = F.col("carried") + F.col("so_far") + F.when(F.col("lasts"), 0).otherwise(1)
    mean = F.col("latency") / F.col("n_calls")
    return loads.groupBy("deployment_id", load.cast("bigint").alias("load")).agg(
        F.sum("calls").alias("n_calls"), F.sum("failed").alias("n_failed"), F.sum("latency").alias("latency")).select(
        "deployment_id", "load", "n_calls", "n_failed", mean.alias("mean_latency_ms"), F.when(mean > 0, 60000 * F.col("load") / mean).alias("calls_per_minute"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
FAILURE_RATES_SQL = """
WITH d AS (SELECT DISTINCT reply_id, deployment_id, stage, success, content IS NULL AS empty FROM model_replies)
SELECT d.deployment_id, m.deployment_name, d.stage, count(*) AS n_calls,
       count(*) FILTER (WHERE NOT success) AS n_failed,
       count(*) FILTER (WHERE success AND empty) AS n_no_content,
       (count(*) FILTER (WHERE NOT success))::DOUBLE / count(*) AS failure_rate
FROM d LEFT JOIN model_deployments m ON m.deployment_id = d.deployment_id
GROUP BY d.deployment_id, m.deployment_name, d.stage
"""

DAILY_CALLS_SQL = """
SELECT CAST(requested_at AS DATE) AS day, deployment_id, count(*) AS n_rows,
       count(DISTINCT reply_id) AS n_calls, count(*) - count(DISTINCT reply_id) AS n_redelivered,
       count(DISTINCT reply_id) FILTER (WHERE NOT success) AS n_failed,
       count(DISTINCT reply_id) FILTER (WHERE date_diff('microsecond', requested_at, received_at) > 3600000000) AS n_late
FROM model_replies GROUP BY 1, 2
"""

LATE_REPLIES_SQL = """
WITH d AS (SELECT DISTINCT reply_id, run_id, record_index, stage, requested_at, received_at FROM model_replies),
l AS (SELECT d.reply_id, d.run_id, d.record_index, d.stage,
             date_diff('microsecond', d.requested_at, d.received_at) / 1e6 AS lag_seconds,
             coalesce(r.ended_at < d.received_at, false) AS after_run_end
      FROM d LEFT JOIN eval_runs r ON r.run_id = d.run_id)
SELECT * FROM l WHERE lag_seconds > 3600 OR after_run_end
"""

RUN_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT reply_id, run_id, record_index, success, requested_at, received_at FROM model_replies),
g AS (SELECT run_id, count(DISTINCT record_index) AS n_records, count(*) AS n_calls,
             count(*) FILTER (WHERE NOT success) AS n_failed,
             min(requested_at) AS first_request, max(received_at) AS last_arrival FROM d GROUP BY run_id)
SELECT run_id, n_records, n_calls, first_request, last_arrival,
       date_diff('microsecond', first_request, last_arrival) / 60e6 AS span_minutes,
       CASE WHEN date_diff('microsecond', first_request, last_arrival) = 0 THEN NULL
            ELSE n_calls / (date_diff('microsecond', first_request, last_arrival) / 60e6) END AS calls_per_minute,
       CASE WHEN date_diff('microsecond', first_request, last_arrival) = 0 THEN NULL
            ELSE n_records / (date_diff('microsecond', first_request, last_arrival) / 60e6) END AS records_per_minute,
       n_failed / n_calls AS error_rate
FROM g
"""
