"""One job per report or table, each a function of (spark, tables folder).

Every job reads the evaluation store under ``folder`` (``<folder>/<table>.parquet``)
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.operators import calls, comparisons, diagnosis, distributions, inference, records, replies, reports, reuse, rubric, status, trials
from arbiter.config import fresh_folder, storage_root
from arbiter.schemas import DEAD_LETTERS, REASONING_FIELDS, VERDICT_FIELDS
from arbiter.tables import TABLE_NAMES, EvalTables, read_table, read_tables

log = logging.getLogger(__name__)


def _t(spark: SparkSession, folder: str) -> EvalTables:
    return read_tables(spark, folder)


def _outcomes(t: EvalTables) -> DataFrame:
    return status.record_outcomes(t.runs, t.records, t.replies)


def _scores(t: EvalTables, shared: bool = False) -> DataFrame:
    s = status.scores(_outcomes(t))
    # Reports that read the scores more than once need none of the judge's texts.
    return materialize(s.drop(*REASONING_FIELDS)) if shared else s


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once in the checkpoint folder for reports that read it several times.

    The evaluation's decoding step is kept as an optimizer boundary, which also
    stops Spark from sharing identical sub-plans; without this, every reference
    would recompute the evaluation.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint(eager=True)


# ------------------------------------------------------------------ records
def extract_question(spark, folder):
    return records.extract_section(_t(spark, folder).records, "question")


def extract_instructions(spark, folder):
    return records.extract_section(_t(spark, folder).records, "instructions")


def extract_full_message(spark, folder):
    return records.extract_section(_t(spark, folder).records, "full_message")


def extract_context_chunks(spark, folder):
    return records.extract_section(_t(spark, folder).records, "context_chunks")


def extract_prior_answer(spark, folder):
    return records.extract_section(_t(spark, folder).records, "prior_answer")


def extract_reference_answer(spark, folder):
    return records.extract_section(_t(spark, folder).records, "reference_text")


def load_records(spark, folder):
    return records.load_records(_t(spark, folder).records)


def limit_records(spark, folder):
    """Records kept under each run's limit; runs refused for a negative limit are logged."""
    t = _t(spark, folder)
    for r in records.rejected_runs(t.runs).collect():
        log.warning("run %s rejected: negative record limit %s", r.run_id, r.max_records)
    return records.limit_records(t.runs, t.records)


def shared_prompt(spark, folder, suffix: str = ""):
    return records.shared_prompt(_t(spark, folder).records, suffix)


def section_coverage(spark, folder):
    return records.section_coverage(_t(spark, folder).records)


def lookup_record(spark, folder, run_id: int | None = None, record_index: int | None = None):
    """One record by (run, index); without arguments, the first record by that key."""
    t = _t(spark, folder)
    if run_id is not None:
        return records.lookup_record(t.records, run_id, record_index)
    first = t.records.agg(F.min(F.struct("run_id", "record_index")).alias("k"))
    keyed = t.records.join(
        first, (F.col("run_id") == F.col("k.run_id")) & (F.col("record_index") == F.col("k.record_index")), "left_semi"
    )
    return records.load_records(keyed)


def validate_records(spark, folder):
    """Layout problems of every record; quarantined records go to a side table below storage."""
    t = _t(spark, folder)
    checks = records.validate_records(t.records)
    side = fresh_folder(spark, "quarantined-records")
    records.quarantine(t.records, checks, side)
    return checks


def duplicate_records(spark, folder):
    return records.duplicate_records(_t(spark, folder).records)


def top_questions(spark, folder, k: int = 20):
    return records.top_questions(_t(spark, folder).records, k)


def approx_distinct_questions(spark, folder):
    return records.approx_distinct_questions(_t(spark, folder).records)


def validate_runs(spark, folder):
    from arbiter.operators.runs import validate_runs as check

    t = _t(spark, folder)
    return check(t.runs, t.deployments)


# ------------------------------------------------------------------ replies and outcomes
def latest_replies(spark, folder):
    return replies.latest_replies(_t(spark, folder).replies)


def record_status(spark, folder):
    return status.record_status(_outcomes(_t(spark, folder)))


def evaluate_scores(spark, folder):
    """The scores table of the recorded evaluation, computed without side effects."""
    return _scores(_t(spark, folder))


def parse_answer(spark, folder):
    return status.parse_answer(_outcomes(_t(spark, folder)))


def parse_verdict(spark, folder):
    return status.parse_verdict(_outcomes(_t(spark, folder)))


def dead_letter(spark, folder):
    """Dead letters of both stages, written to a quarantine table and read back from it."""
    target = fresh_folder(spark, "dead-letters")
    status.dead_letters(_outcomes(_t(spark, folder))).write.parquet(target)
    return spark.read.schema(DEAD_LETTERS).parquet(target).select(*[f.name for f in DEAD_LETTERS.fields])


def attach_answers(spark, folder):
    return status.attach_answers(_outcomes(_t(spark, folder)))


def filter_unanswered(spark, folder):
    return status.filter_unanswered(status.attach_answers(_outcomes(_t(spark, folder))))


def build_judge_input(spark, folder):
    return status.judge_inputs(_outcomes(_t(spark, folder)))


def status_breakdown(spark, folder):
    return status.status_breakdown(status.record_status(_outcomes(_t(spark, folder))))


def run_summary(spark, folder):
    t = _t(spark, folder)
    return status.run_summary(t.runs, status.record_status(_outcomes(t)))


def reply_outcomes(spark, folder):
    return calls.reply_outcomes(_outcomes(_t(spark, folder)))


# ------------------------------------------------------------------ reports over scores
def scores_long(spark, folder):
    return reports.scores_long(_scores(_t(spark, folder)))


def score_differences(spark, folder):
    return reports.score_differences(_scores(_t(spark, folder)))


def score_describe(spark, folder):
    return reports.score_describe(_scores(_t(spark, folder)))


def best_answer_distribution(spark, folder):
    return reports.best_answer_distribution(_scores(_t(spark, folder)))


def pairwise_mean_diff(spark, folder):
    return reports.pairwise_mean_diff(_scores(_t(spark, folder)))


def high_quality_rate(spark, folder, threshold: float = reports.HIGH_QUALITY_THRESHOLD):
    return reports.high_quality_rate(_scores(_t(spark, folder)), threshold)


def win_rate(spark, folder):
    return reports.win_rate(_scores(_t(spark, folder)))


def error_breakdown(spark, folder):
    return reports.error_breakdown(status.dead_letters(_outcomes(_t(spark, folder))))


def results_report(spark, folder):
    t = _t(spark, folder)
    o = status.record_outcomes(t.runs, t.records, t.replies)
    narrow = materialize(o.select("run_id", "record_index", "status", *[F.col(f"J.decoded.{c}").alias(c) for c in VERDICT_FIELDS]))
    scores = narrow.where(F.col("status") == "ok").drop("status")
    dead = narrow.where(F.col("status").isin(*status.DEAD_LETTER_STATUSES)).select("run_id")
    return reports.results_report(narrow.select("run_id").distinct(), scores, dead)


def run_leaderboard(spark, folder):
    t = _t(spark, folder)
    return reports.run_leaderboard(t.runs, _scores(t, shared=True))


def deployment_head_to_head(spark, folder):
    t = _t(spark, folder)
    return reports.deployment_head_to_head(t.runs, t.deployments, _scores(t))


def best_answer_by_judge(spark, folder):
    t = _t(spark, folder)
    return reports.best_answer_by_judge(t.runs, _scores(t))


def table_shape(spark, folder):
    t = _t(spark, folder)
    frames = dict(zip(TABLE_NAMES, (t.deployments, t.runs, t.records, t.replies, t.marks)))
    return reports.table_shape({k: frames[k] for k in ("eval_runs", "prompt_records", "model_replies", "rubric_marks", "model_deployments")})


# ------------------------------------------------------------------ distributions
def score_histogram(spark, folder):
    return distributions.score_histogram(_scores(_t(spark, folder), shared=True))


def diff_histogram(spark, folder):
    return distributions.diff_histogram(_scores(_t(spark, folder), shared=True))


def auto_histogram(spark, folder):
    return distributions.auto_histogram(_scores(_t(spark, folder), shared=True))


def score_density(spark, folder):
    return distributions.score_density(_scores(_t(spark, folder), shared=True))


def score_pairs(spark, folder):
    return distributions.score_pairs(_scores(_t(spark, folder)))


def approx_score_quantiles(spark, folder):
    t = _t(spark, folder)
    return distributions.approx_score_quantiles(t.runs, _scores(t))


def win_rate_bootstrap(spark, folder):
    return distributions.win_rate_bootstrap(_scores(_t(spark, folder)))


# ------------------------------------------------------------------ rubric and audits
def rubric_score(spark, folder):
    return rubric.rubric_score(_t(spark, folder).marks)


def verdict_audit(spark, folder):
    return rubric.verdict_audit(_scores(_t(spark, folder)))


def rubric_judge_gap(spark, folder):
    t = _t(spark, folder)
    return rubric.rubric_judge_gap(t.marks, _scores(t))


def rejudge_agreement(spark, folder):
    return rubric.rejudge_agreement(_t(spark, folder).replies)


def judge_position_bias(spark, folder):
    return trials.judge_position_bias(read_table(spark, folder, "judge_trials"))


# ------------------------------------------------------------------ model calls
def _taken_sections(t: EvalTables) -> DataFrame:
    return records.with_sections(records.taken_records(t.runs, t.records))


def build_chat_request(spark, folder):
    t = _t(spark, folder)
    requests = inference.chat_requests(t.runs, _taken_sections(t), t.deployments)
    return requests.select("run_id", "record_index", "stage", "model", "messages", "max_completion_tokens")


def generate(spark, folder):
    """Every answer request sent to the recorded backend (the stored final replies)."""
    t = _t(spark, folder)
    requests = inference.chat_requests(t.runs, _taken_sections(t), t.deployments)
    return inference.generate(requests, inference.RecordedBackend(t.replies))


def generate_pair(spark, folder):
    t = _t(spark, folder)
    taken = _taken_sections(t)
    requests = inference.chat_requests(t.runs, taken, t.deployments)
    return inference.generate_pair(inference.generate(requests, inference.RecordedBackend(t.replies)), taken)


def judge(spark, folder):
    """Judge requests for records whose answers parsed, answered by the recorded backend."""
    t = _t(spark, folder)
    requests = inference.judge_requests(t.runs, status.judge_inputs(_outcomes(t)), t.deployments)
    results = inference.RecordedBackend(t.replies).results(requests)
    return results.select("run_id", "record_index", "model", "success", "content", "error")


def evaluate_run(spark, folder):
    """The full evaluation replayed through the recorded backend; every output is written."""
    from arbiter.plans.evaluate import evaluate

    t = _t(spark, folder)
    return evaluate(spark, t, inference.RecordedBackend(t.replies)).scores.select(
        "run_id", "record_index", *VERDICT_FIELDS
    )


def resume_evaluation(spark, folder):
    from arbiter.plans.resume import pending_calls

    t = _t(spark, folder)
    return pending_calls(t.runs, t.records, t.replies)


def retry_failed_calls(spark, folder, max_rounds: int = 3):
    from arbiter.plans.resume import retry_failed_calls as retry

    t = _t(spark, folder)
    return retry(spark, t.runs, t.records, t.replies, max_rounds)


# ------------------------------------------------------------------ calls
def failure_rate_by_deployment(spark, folder):
    t = _t(spark, folder)
    return calls.failure_rate_by_deployment(t.replies, t.deployments)


def latency_percentiles(spark, folder):
    t = _t(spark, folder)
    return calls.latency_percentiles(t.replies, t.deployments)


def daily_call_volume(spark, folder):
    return calls.daily_call_volume(_t(spark, folder).replies)


def late_replies(spark, folder):
    t = _t(spark, folder)
    return calls.late_replies(t.replies, t.runs)


def call_budget_check(spark, folder):
    t = _t(spark, folder)
    return calls.call_budget_check(t.replies, t.records)



# ------------------------------------------------------------------ added reports
def run_throughput(spark, folder):
    t = _t(spark, folder)
    return calls.run_throughput(t.replies)


def length_score_correlation(spark, folder):
    return reports.length_score_correlation(_outcomes(_t(spark, folder)), materialize)


# ------------------------------------------------------------------ comparisons across runs
def model_ratings(spark, folder):
    t = _t(spark, folder)
    return comparisons.model_ratings(t.runs, _scores(t))


def compare_fine_tunes(spark, folder):
    t = _t(spark, folder)
    return comparisons.compare_fine_tunes(t.runs, t.records, _scores(t))


def answer_overlap(spark, folder):
    return comparisons.answer_overlap(_outcomes(_t(spark, folder)))


# ------------------------------------------------------------------ why an evaluation came out as it did
def check_grounding(spark, folder):
    return diagnosis.check_grounding(_outcomes(_t(spark, folder)))


def find_weak_subjects(spark, folder):
    t = _t(spark, folder)
    return diagnosis.find_weak_subjects(materialize(diagnosis.question_losses(t.runs, _outcomes(t))))


def judge_drift(spark, folder):
    return diagnosis.judge_drift(materialize(diagnosis.reference_scores(_outcomes(_t(spark, folder)))))


def panel_verdicts(spark, folder):
    return trials.panel_verdicts(read_table(spark, folder, "judge_trials"), _scores(_t(spark, folder)))


def endpoint_load(spark, folder):
    return calls.endpoint_load(_t(spark, folder).replies)


def reuse_answers(spark, folder):
    """Store the first usable answer to each distinct request, then serve all equal requests from the store."""
    t = _t(spark, folder)
    requests = materialize(reuse.answer_requests(t.runs, _outcomes(t)))
    store = fresh_folder(spark, "answers-to-reuse")
    reuse.first_answers(requests).write.parquet(store)
    return reuse.reuse_answers(requests, spark.read.parquet(store))
