"""Per-record outcomes of an evaluation and the tables derived from them.

For each taken record the final fine-tuned (F), base (B) and judge (J) replies
are decoded strictly and checked in a fixed order; the first failing check names
the record's ``status``:

==== ==================================================== =================
 #   check                                                status
==== ==================================================== =================
 1   F or B has no reply yet                              pending
 2   F or B call raised                                   call_failed
 3   F or B returned no content                           empty_response
 4   F is not valid JSON                                  answer_bad_json
 5   F is not an object with key ``answer``               answer_missing
 6   B is not valid JSON                                  answer_bad_json
 7   B is not an object with key ``answer``               answer_missing
 8   J has no reply yet                                   pending
 9   J call raised                                        judge_failed
 10  J returned no content                                judge_empty
 11  J is not valid JSON                                  judge_bad_json
 12  J is valid JSON but not an object                    judge_not_object
 13  otherwise                                            ok
==== ==================================================== =================

Invalid JSON at 4, 6 and 11 is a *dead letter*: its raw text and decoder
message are kept for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiter.operators.records import loaded_columns, taken_records, with_sections
from arbiter.functions.replies import ANSWER_PART, VERDICT_PART, with_all_decoded
from arbiter.operators.replies import RECORD_KEY, answer_outcome, final_replies
from arbiter.schemas import SCORE_SERIES, VERDICT_FIELDS

STAGE_ALIASES = {"fine_tuned": "F", "base": "B", "judge": "J"}
DEAD_LETTER_STATUSES = ("answer_bad_json", "judge_bad_json")
JUDGE_ERROR_PREFIX = "Evaluation JSON error: "


def stage_results(results: DataFrame) -> DataFrame:
    """One row per (run_id, record_index) with the result of each stage as F, B and J.

    ``results`` holds at most one row per (run_id, record_index, stage) with
    ``success``, ``content`` and ``error``; a row whose ``success`` is NULL means no
    result is stored and counts as absent. Contents are not decoded yet (see
    ``decode_stages``), so the pivot keeps the partitioning of its input.
    """
    extra = [c for c in ("reply_id", "deployment_id", "attempt", "requested_at") if c in results.columns]
    payload = F.struct(*extra, "success", "content", "error")
    present = F.col("success").isNotNull()
    return results.groupBy(*RECORD_KEY).agg(
        *[
            F.first(F.when((F.col("stage") == stage) & present, payload), ignorenulls=True).alias(alias)
            for stage, alias in STAGE_ALIASES.items()
        ]
    )


def decode_stages(df: DataFrame, stages: tuple = ("F", "B", "J")) -> DataFrame:
    """Add ``decoded`` to each of the given stage structs (F, B, J).

    Decoding runs after the join with the records: the Python fallback of the
    decoder does not report its output partitioning, and placing it last keeps
    it from adding a shuffle of the reply texts.
    """
    texts = {f"_{s}_decoded": (F.col(f"{s}.content"), VERDICT_PART if s == "J" else ANSWER_PART) for s in stages}
    df = with_all_decoded(df, texts)
    return df.withColumns({s: F.col(s).withField("decoded", F.col(f"_{s}_decoded")) for s in stages}).drop(*texts)


def stage_replies(replies: DataFrame) -> DataFrame:
    """``stage_results`` of the final stored reply of every call."""
    return stage_results(final_replies(replies))


def _valid(s: str) -> F.Column:
    return F.col(f"{s}.decoded.valid")


def _has_answer(s: str) -> F.Column:
    return F.col(f"{s}.decoded.has_answer")


def status_expr() -> F.Column:
    f_ok = F.col("F.success")
    b_ok = F.col("B.success")
    return (
        F.when(F.col("F").isNull() | F.col("B").isNull(), "pending")
        .when(~f_ok | ~b_ok, "call_failed")
        .when(F.col("F.content").isNull() | F.col("B.content").isNull(), "empty_response")
        .when(~_valid("F"), "answer_bad_json")
        .when(~_has_answer("F"), "answer_missing")
        .when(~_valid("B"), "answer_bad_json")
        .when(~_has_answer("B"), "answer_missing")
        .when(F.col("J").isNull(), "pending")
        .when(~F.col("J.success"), "judge_failed")
        .when(F.col("J.content").isNull(), "judge_empty")
        .when(~_valid("J"), "judge_bad_json")
        .when(F.col("J.decoded.kind") != "object", "judge_not_object")
        .otherwise("ok")
    )


def outcomes_from_results(taken: DataFrame, results: DataFrame) -> DataFrame:
    """Every taken record with its F/B/J results and its ``status``."""
    joined = taken.join(stage_results(results), list(RECORD_KEY), "left")
    return decode_stages(joined).withColumn("status", status_expr())


def answer_outcomes(taken: DataFrame, answers: DataFrame) -> DataFrame:
    """Taken records with their decoded fine-tuned and base results (F, B), before any judging."""
    per = stage_results(answers).select(*RECORD_KEY, "F", "B")
    return decode_stages(taken.join(per, list(RECORD_KEY), "left"), ("F", "B"))


def record_outcomes(runs: DataFrame, records: DataFrame, replies: DataFrame) -> DataFrame:
    """Every taken record with its final F/B/J replies and its ``status``.

    The records side is shuffled on (run_id, record_index) to meet the replies,
    which already carry that partitioning from the final-reply aggregation.
    """
    return outcomes_from_results(taken_records(runs, records), final_replies(replies))


def record_status(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("run_id", "record_index", "status")


def scores(outcomes: DataFrame) -> DataFrame:
    """The scores table: the parsed verdict of every record whose status is ok."""
    return outcomes.where(F.col("status") == "ok").select(
        "run_id", "record_index", *[F.col(f"J.decoded.{c}").alias(c) for c in VERDICT_FIELDS]
    )


def parse_answer(outcomes: DataFrame) -> DataFrame:
    """Decoding outcome and answer of each final answer reply of a taken record (one pass)."""
    items = []
    for stage, alias in (("fine_tuned", "F"), ("base", "B")):
        c = F.col(alias)
        outcome = answer_outcome(c.getField("success"), c.getField("content"), c.getField("decoded"))
        items.append(
            F.when(
                c.isNotNull(),
                F.struct(
                    F.lit(stage).alias("stage"),
                    outcome.alias("outcome"),
                    F.when(outcome == "ok", c.getField("decoded").getField("answer")).alias("answer"),
                ),
            )
        )
    rows = outcomes.select("run_id", "record_index", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("a"))
    return rows.select("run_id", "record_index", "a.stage", "a.outcome", "a.answer")


def parse_verdict(outcomes: DataFrame) -> DataFrame:
    """Typed verdict of every taken record whose final judge reply decodes to an object."""
    j = F.col("J")
    usable = (
        j.isNotNull()
        & j.getField("success")
        & j.getField("content").isNotNull()
        & (F.col("J.decoded.kind") == "object")
    )
    return outcomes.where(usable).select(
        "run_id", "record_index", *[F.col(f"J.decoded.{c}").alias(c) for c in VERDICT_FIELDS]
    )


def dead_letters(outcomes: DataFrame) -> DataFrame:
    """Raw text and decoder message of each reply that was not valid JSON.

    Answer-stage letters carry both answers' texts and the first invalid one's
    message (fine-tuned checked first); judge letters carry the verdict text and a
    prefixed message.
    """
    answer_stage = F.col("status") == "answer_bad_json"
    first_bad = F.when(~_valid("F"), F.col("F.decoded.error")).otherwise(F.col("B.decoded.error"))
    return outcomes.where(F.col("status").isin(*DEAD_LETTER_STATUSES)).select(
        "run_id",
        F.col("record_index").alias("line"),
        F.when(answer_stage, first_bad)
        .otherwise(F.concat(F.lit(JUDGE_ERROR_PREFIX), F.col("J.decoded.error")))
        .alias("error"),
        F.when(answer_stage, F.col("F.content")).alias("ft_response"),
        F.when(answer_stage, F.col("B.content")).alias("pv_response"),
        F.when(~answer_stage, F.col("J.content")).alias("evaluation_response"),
    )


def attach_answers(outcomes: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Loaded records with both parsed answers, only for records whose status is ok.

    ``also`` names further columns of the records to keep. Records read from files have no ``record_id``.
    """
    ok = F.col("status") == "ok"
    answers = {
        name: F.when(ok, F.coalesce(F.col(f"{stage}.decoded.answer"), F.lit(""))).otherwise(F.lit(""))
        for name, stage in (("fine_tuned_answer", "F"), ("base_answer", "B"))
    }
    return with_sections(outcomes).withColumns(answers).select(*loaded_columns(outcomes), *also)


def filter_unanswered(answers: DataFrame) -> DataFrame:
    """Records whose base answer is still empty after answers were attached."""
    return answers.where(F.coalesce(F.col("base_answer"), F.lit("")) == "").select("run_id", "record_index")


def answers_parsed() -> F.Column:
    """Both answer replies are present and decode to objects holding ``answer``."""
    ok = F.lit(True)
    for s in ("F", "B"):
        ok = ok & F.col(s).isNotNull() & F.col(f"{s}.success") & F.col(f"{s}.content").isNotNull()
        ok = ok & F.col(f"{s}.decoded.valid") & F.col(f"{s}.decoded.has_answer")
    return F.coalesce(ok, F.lit(False))


def calls_made(outcomes: DataFrame) -> DataFrame:
    """Model calls per record (``n_calls``): one per answer, and one for the judge if both answers parsed."""
    made = [F.col("F").isNotNull(), F.col("B").isNotNull(), F.col("J").isNotNull() & answers_parsed()]
    return outcomes.select("run_id", "record_index", sum((c.cast("long") for c in made), F.lit(0)).alias("n_calls")).where("n_calls > 0")


def record_results(outcomes: DataFrame) -> DataFrame:
    """What came of each record: status, question, both answers and the verdict; the last two only if all went well."""
    verdict = ("best_answer", *SCORE_SERIES)
    ok = F.col("status") == "ok"
    with_verdict = outcomes.withColumns({c: F.when(ok, F.col(f"J.decoded.{c}")) for c in verdict})
    return attach_answers(with_verdict, also=("status", *verdict)).select(
        "run_id", "record_index", "status", "question", "fine_tuned_answer", "base_answer", *verdict)


def judge_inputs(outcomes: DataFrame, separator: str = "") -> DataFrame:
    """The judge's user text for records whose two answers both parsed.

    What became of the judge call does not matter, so a record that still waits for
    its verdict is included. Five labelled parts are joined by ``separator`` (none by
    default); a NULL part prints as ``None``.
    """
    sections = with_sections(outcomes.where(answers_parsed()))

    def part(label, c):
        return [F.lit(label), F.coalesce(c, F.lit("None"))]

    pieces = (
        part("question: ", F.col("question"))
        + part("reference_answer: ", F.col("reference_text"))
        + part("base_answer: ", F.col("B.decoded.answer"))
        + part("fine_tuned_answer: ", F.col("F.decoded.answer"))
        + part("context: ", F.col("full_message"))
    )
    if separator:
        joined = F.concat_ws(separator, *[F.concat(pieces[i], pieces[i + 1]) for i in range(0, len(pieces), 2)])
    else:
        joined = F.concat(*pieces)
    return sections.select("run_id", "record_index", joined.alias("judge_input"))


def status_breakdown(statuses: DataFrame) -> DataFrame:
    """Per run and status, the records and their share of the run's taken records."""
    from pyspark.sql import Window

    counts = statuses.groupBy("run_id", "status").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("run_id"))
    return counts.select("run_id", "status", "n", (F.col("n") / total).alias("share"))


def run_summary(runs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Closing metrics per run: totals, success rate, elapsed and per-record seconds.

    ``failed`` counts dead letters only; ``dropped`` is what is left, pending and
    other failures included.
    """
    per_run = statuses.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "ok").alias("successful"),
        F.count_if(F.col("status").isin(*DEAD_LETTER_STATUSES)).alias("failed"),
    )
    valid = runs.where(F.col("max_records").isNull() | (F.col("max_records") >= 0)).select(
        "run_id", "started_at", "ended_at"
    )
    j = valid.join(per_run, "run_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    successful = F.coalesce(F.col("successful"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("failed"), F.lit(0)).cast("bigint")
    elapsed = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(1e6)
    return j.select(
        "run_id",
        total.alias("total"),
        successful.alias("successful"),
        failed.alias("failed"),
        (total - successful - failed).alias("dropped"),
        F.try_divide(successful.cast("double"), total.cast("double")).alias("success_rate"),
        elapsed.alias("elapsed_seconds"),
        F.try_divide(elapsed, total.cast("double")).alias("seconds_per_record"),
    )
