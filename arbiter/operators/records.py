"""Question records: sections, run limits, layout checks and duplicate lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiter.functions import text

SECTION_NAMES = ("question", "instructions", "full_message", "context_chunks", "prior_answer", "reference_text")
LOADED_COLUMNS = ("record_id", "run_id", "record_index") + SECTION_NAMES + ("fine_tuned_answer", "base_answer")


def loaded_columns(records: DataFrame) -> list[str]:
    """The columns of loaded records; records read from files are known by run and position alone."""
    return [c for c in LOADED_COLUMNS if c != "record_id" or c in records.columns]


def with_sections(records: DataFrame) -> DataFrame:
    """Add the six extracted text columns in one projection."""
    return records.withColumns(text.section_columns())


def load_records(records: DataFrame) -> DataFrame:
    """The evaluation's first stage: records, their sections and two empty answers."""
    empty = {"fine_tuned_answer": F.lit(""), "base_answer": F.lit("")}
    return with_sections(records).withColumns(empty).select(*loaded_columns(records))


def extract_section(records: DataFrame, name: str) -> DataFrame:
    """One extracted section per record, keyed by run and record index."""
    return records.select("run_id", "record_index", text.section_columns()[name].alias(name))


def valid_limit(max_records: F.Column) -> F.Column:
    """A run is evaluated unless its record limit is negative."""
    return max_records.isNull() | (max_records >= 0)


def taken_records(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Records the evaluation takes: runs known, limit not negative, index below a positive limit.

    ``runs`` is joined on ``run_id`` only; adaptive execution broadcasts it when its
    measured size allows and shuffles otherwise.
    """
    limits = runs.select("run_id", "max_records").where(valid_limit(F.col("max_records")))
    kept = records.join(limits, "run_id", "inner").where(
        F.col("max_records").isNull()
        | (F.col("max_records") == 0)
        | (F.col("record_index") < F.col("max_records"))
    )
    return kept.drop("max_records")


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Runs refused for a negative record limit."""
    return runs.where(F.col("max_records") < 0).select("run_id", "run_name", "max_records")


def limit_records(runs: DataFrame, records: DataFrame) -> DataFrame:
    return taken_records(runs, records).select("run_id", "record_index", "record_id")


def shared_prompt(records: DataFrame, suffix: str = "") -> DataFrame:
    """Every record gets its run's first record's instructions plus ``suffix``.

    The per-run prompt is a partial aggregation (``min_by``), joined back on
    ``run_id``; adaptive skew handling splits the large run's side of the join.
    """
    with_instr = records.select("run_id", "record_index", text.instructions(F.col("messages")).alias("instr"))
    first = with_instr.groupBy("run_id").agg(
        F.concat(F.min_by("instr", "record_index"), F.lit(suffix)).alias("system_prompt")
    )
    return with_instr.select("run_id", "record_index").join(first, "run_id", "inner")


def section_coverage(records: DataFrame) -> DataFrame:
    """Per run, how many records yielded each prompt section."""
    loaded = load_records(records)

    def filled(c):
        return F.count_if(F.col(c) != "")

    return loaded.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("question").alias("n_question"),
        filled("instructions").alias("n_instructions"),
        filled("full_message").alias("n_full_message"),
        filled("prior_answer").alias("n_prior_answer"),
        filled("context_chunks").alias("n_context_chunks"),
        F.count_if(F.col("reference_text").isNotNull() & (F.col("reference_text") != "")).alias("n_reference"),
        F.avg(F.length("full_message").cast("double")).alias("mean_full_message_chars"),
    )


def lookup_record(records: DataFrame, run_id: int, record_index: int) -> DataFrame:
    """The loaded row of one record, or no row. The filter reaches the Parquet scan."""
    one = records.where((F.col("run_id") == F.lit(run_id)) & (F.col("record_index") == F.lit(record_index)))
    return load_records(one)


RECORD_REASONS = (
    "messages_null",
    "messages_empty",
    "content_null",
    "multiple_messages",
    "no_question_marker",
    "question_unmatched",
    "no_answer_marker",
    "no_chunks_marker",
    "chunks_before_answer",
    "reference_missing",
    "reference_empty",
    "duplicate_line",
)


def _line_rank(records: DataFrame) -> DataFrame:
    """Mark records that repeat an earlier line of the same run.

    Grouping is on the full line (messages and reference answer, NULLs equal), so
    equality is exact; the aggregate keeps only the lowest index per line, and a
    join brings it back, so no group is ever gathered in one place.
    """
    keys = ("run_id", "messages", "reference_answer")
    first = records.groupBy(*keys).agg(F.min("record_index").alias("first_index"))
    first = first.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "first_index")
    same = [records[k].eqNullSafe(first[f"_k_{k}"]) for k in keys]
    cond = same[0] & same[1] & same[2]
    joined = records.join(first, cond, "left").drop(*[f"_k_{k}" for k in keys])
    return joined.withColumn("duplicate_line", F.col("record_index") > F.col("first_index"))


def validate_records(records: DataFrame) -> DataFrame:
    """Layout problems of every record, and whether the record must be quarantined."""
    m = F.col("messages")
    c = text.first_content(m)
    q = F.instr(c, text.QUESTION_MARKER)
    a = F.instr(c, text.ANSWER_MARKER)
    k = F.instr(c, text.CHUNKS_MARKER)
    ref = F.col("reference_answer")
    checks = {
        "messages_null": m.isNull(),
        "messages_empty": F.size(m) == 0,
        "content_null": (F.size(m) > 0) & F.get(m, 0).getField("content").isNull(),
        "multiple_messages": F.size(m) > 1,
        "no_question_marker": q == 0,
        "question_unmatched": (q > 0) & text.question(m).isNull(),
        "no_answer_marker": a == 0,
        "no_chunks_marker": k == 0,
        "chunks_before_answer": (a > 0) & (k > 0) & (k < a),
        "reference_missing": ref.isNull() | ref.getField("answer").isNull(),
        "reference_empty": ref.getField("answer") == "",
        "duplicate_line": F.col("duplicate_line"),
    }
    flagged = _line_rank(records).select(
        "run_id",
        "record_index",
        "record_id",
        F.filter(
            F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in RECORD_REASONS]),
            lambda x: x.isNotNull(),
        ).alias("reasons"),
    )
    quarantine = ("messages_null", "messages_empty", "content_null", "reference_missing")
    return flagged.where(F.size("reasons") > 0).withColumn(
        "quarantined", F.exists("reasons", lambda x: x.isin(*quarantine))
    )


def quarantine(records: DataFrame, checks: DataFrame, side_table: str) -> DataFrame:
    """Write quarantined records with their reasons to ``side_table``; return the others unchanged."""
    bad = checks.where("quarantined").select("run_id", "record_index", "reasons")
    records.join(bad, ["run_id", "record_index"], "inner").write.mode("errorifexists").parquet(side_table)
    return records.join(bad.select("run_id", "record_index"), ["run_id", "record_index"], "left_anti")


def duplicate_records(records: DataFrame) -> DataFrame:
    """Groups of identical lines within a run, with every member's index ascending."""
    groups = records.groupBy("run_id", "messages", "reference_answer").agg(
        F.min("record_index").alias("first_record_index"),
        F.sort_array(F.collect_list("record_index")).alias("record_indexes"),
        F.count(F.lit(1)).alias("n"),
    )
    return groups.where(F.col("n") >= 2).select("run_id", "first_record_index", "record_indexes", "n")


def questions(records: DataFrame) -> DataFrame:
    return records.select("run_id", text.question(F.col("messages")).alias("question"))


def top_questions(records: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent questions over all runs, with record and run counts.

    Two partial aggregations (per question and run, then per question) keep a hot
    question from landing in one task; the final order-and-limit is a top-k.
    """
    q = questions(records).where(F.col("question").isNotNull() & (F.col("question") != ""))
    per_run = q.groupBy("question", "run_id").agg(F.count(F.lit(1)).alias("n"))
    per_q = per_run.groupBy("question").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_runs"))
    top = per_q.orderBy(F.desc("n"), F.asc("question")).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("question"))).cast("int").alias("rank"),
        "question",
        "n",
        "n_runs",
    )


def approx_distinct_questions(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct questions per run and overall, from mergeable HLL sketches.

    One sketch per run is built with partial aggregation; the overall figure is the
    union of the per-run sketches, so the records are read once. In the sketch's
    exact (small) mode the estimate equals the true count.
    """
    q = questions(records)
    # The sketch skips empty strings; a fixed prefix keeps '' countable and values distinct.
    key = F.concat(F.lit("q:"), F.col("question"))
    per_run = q.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.hll_sketch_agg(key, lg_k).alias("sketch")
    )
    overall = per_run.agg(
        F.lit(None).cast("bigint").alias("run_id"),
        F.sum("n_records").alias("n_records"),
        F.hll_union_agg("sketch", True).alias("sketch"),
    )
    both = per_run.unionByName(overall)
    return both.select("run_id", "n_records", F.hll_sketch_estimate("sketch").alias("approx_distinct"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of what some of these jobs return, over views named after the
# tables; the tests compare the jobs with them.
_WS_SQL = " || ".join(f"chr({ord(c)})" for c in text.WHITESPACE)
_C_SQL = "coalesce(messages[1].content, '')"
_QUESTION_SQL = (
    "CASE WHEN len(messages) = 1 AND messages[1].content IS NOT NULL "
    r"AND regexp_matches(messages[1].content, '(?s)Question:\n(.*?)\nAnswer') "
    r"THEN trim(regexp_extract(messages[1].content, '(?s)Question:\n(.*?)\nAnswer', 1), " + _WS_SQL + ") END"
)
_INSTRUCTIONS_SQL = (
    f"CASE WHEN instr({_C_SQL}, 'Question:') > 0 "
    f"THEN trim(substring({_C_SQL}, 1, instr({_C_SQL}, 'Question:') - 1), {_WS_SQL}) ELSE '' END"
)
_FULL_MESSAGE_SQL = (
    f"CASE WHEN instr({_C_SQL}, 'Question:') > 0 "
    f"THEN trim(substring({_C_SQL}, instr({_C_SQL}, 'Question:')), {_WS_SQL}) ELSE '' END"
)
_CHUNKS_SQL = (
    f"CASE WHEN instr({_C_SQL}, 'Relevant Information Chunks::') > 0 "
    f"THEN trim(substring({_C_SQL}, instr({_C_SQL}, 'Relevant Information Chunks::') + 29), {_WS_SQL}) ELSE '' END"
)
_S0 = f"(instr({_C_SQL}, 'Answer from the finetuning:') - 1 + 27)"
_E0 = (
    f"(CASE WHEN instr({_C_SQL}, 'Relevant Information Chunks::') > 0 "
    f"THEN instr({_C_SQL}, 'Relevant Information Chunks::') - 1 ELSE length({_C_SQL}) - 1 END)"
)
_PRIOR_SQL = (
    f"CASE WHEN instr({_C_SQL}, 'Answer from the finetuning:') > 0 AND {_E0} > {_S0} "
    f"THEN trim(substring({_C_SQL}, {_S0} + 1, {_E0} - {_S0}), {_WS_SQL}) ELSE '' END"
)

EXTRACT_QUESTION_SQL = f"SELECT run_id, record_index, {_QUESTION_SQL} AS question FROM prompt_records"
EXTRACT_INSTRUCTIONS_SQL = f"SELECT run_id, record_index, {_INSTRUCTIONS_SQL} AS instructions FROM prompt_records"
EXTRACT_FULL_MESSAGE_SQL = f"SELECT run_id, record_index, {_FULL_MESSAGE_SQL} AS full_message FROM prompt_records"
EXTRACT_CONTEXT_CHUNKS_SQL = f"SELECT run_id, record_index, {_CHUNKS_SQL} AS context_chunks FROM prompt_records"
EXTRACT_PRIOR_ANSWER_SQL = f"SELECT run_id, record_index, {_PRIOR_SQL} AS prior_answer FROM prompt_records"
EXTRACT_REFERENCE_ANSWER_SQL = "SELECT run_id, record_index, reference_answer.answer AS reference_text FROM prompt_records"

LIMITED_RECORDS_SQL = """
SELECT p.run_id, p.record_index, p.record_id
FROM prompt_records p JOIN eval_runs r ON r.run_id = p.run_id
WHERE (r.max_records IS NULL OR r.max_records >= 0)
  AND (r.max_records IS NULL OR r.max_records = 0 OR p.record_index < r.max_records)
"""

DUPLICATE_LINES_SQL = """
SELECT run_id, min(record_index) AS first_record_index,
       list(record_index ORDER BY record_index) AS record_indexes, count(*) AS n
FROM prompt_records GROUP BY run_id, messages, reference_answer HAVING count(*) >= 2
"""

TOP_QUESTIONS_SQL = f"""
WITH q AS (SELECT run_id, {_QUESTION_SQL} AS question FROM prompt_records),
f AS (SELECT question, count(*) AS n, count(DISTINCT run_id) AS n_runs FROM q
      WHERE question IS NOT NULL AND question <> '' GROUP BY question)
SELECT CAST(row_number() OVER (ORDER BY n DESC, question) AS INTEGER) AS rank, question, n, n_runs
FROM f ORDER BY n DESC, question LIMIT 20
"""

SECTION_COVERAGE_SQL = f"""
WITH s AS (
  SELECT run_id, {_QUESTION_SQL} AS question, {_INSTRUCTIONS_SQL} AS instructions,
         {_FULL_MESSAGE_SQL} AS full_message, {_CHUNKS_SQL} AS context_chunks,
         {_PRIOR_SQL} AS prior_answer, reference_answer.answer AS reference_text
  FROM prompt_records)
SELECT run_id, count(*) AS n_records, count(question) AS n_question,
       count(*) FILTER (WHERE instructions <> '') AS n_instructions,
       count(*) FILTER (WHERE full_message <> '') AS n_full_message,
       count(*) FILTER (WHERE prior_answer <> '') AS n_prior_answer,
       count(*) FILTER (WHERE context_chunks <> '') AS n_context_chunks,
       count(*) FILTER (WHERE reference_text IS NOT NULL AND reference_text <> '') AS n_reference,
       avg(length(full_message))::DOUBLE AS mean_full_message_chars
FROM s GROUP BY run_id
"""

LOADED_RECORDS_SQL = f"""
SELECT record_id, run_id, record_index, {_QUESTION_SQL} AS question, {_INSTRUCTIONS_SQL} AS instructions,
       {_FULL_MESSAGE_SQL} AS full_message, {_CHUNKS_SQL} AS context_chunks, {_PRIOR_SQL} AS prior_answer,
       reference_answer.answer AS reference_text, '' AS fine_tuned_answer, '' AS base_answer
FROM prompt_records
"""

SHARED_PROMPT_SQL = f"""
WITH i AS (SELECT run_id, record_index, {_INSTRUCTIONS_SQL} AS instr FROM prompt_records),
f AS (SELECT run_id, arg_min(instr, record_index) AS system_prompt FROM i GROUP BY run_id)
SELECT i.run_id, i.record_index, f.system_prompt FROM i JOIN f ON f.run_id = i.run_id
"""

RECORD_CHECKS_SQL = f"""
WITH r AS (
  SELECT *, instr({_C_SQL}, 'Question:') AS q, instr({_C_SQL}, 'Answer from the finetuning:') AS a,
         instr({_C_SQL}, 'Relevant Information Chunks::') AS k, {_QUESTION_SQL} AS question,
         min(record_index) OVER (PARTITION BY run_id, messages, reference_answer) AS first_index
  FROM prompt_records),
c AS (
  SELECT run_id, record_index, record_id, list_filter([
      CASE WHEN messages IS NULL THEN 'messages_null' END,
      CASE WHEN len(messages) = 0 THEN 'messages_empty' END,
      CASE WHEN len(messages) > 0 AND messages[1].content IS NULL THEN 'content_null' END,
      CASE WHEN len(messages) > 1 THEN 'multiple_messages' END,
      CASE WHEN q = 0 THEN 'no_question_marker' END,
      CASE WHEN q > 0 AND question IS NULL THEN 'question_unmatched' END,
      CASE WHEN a = 0 THEN 'no_answer_marker' END,
      CASE WHEN k = 0 THEN 'no_chunks_marker' END,
      CASE WHEN a > 0 AND k > 0 AND k < a THEN 'chunks_before_answer' END,
      CASE WHEN reference_answer IS NULL OR reference_answer.answer IS NULL THEN 'reference_missing' END,
      CASE WHEN reference_answer.answer = '' THEN 'reference_empty' END,
      CASE WHEN record_index > first_index THEN 'duplicate_line' END], lambda x: x IS NOT NULL) AS reasons
  FROM r)
SELECT run_id, record_index, record_id, reasons,
       list_has_any(reasons, ['messages_null', 'messages_empty', 'content_null', 'reference_missing']) AS quarantined
FROM c WHERE len(reasons) > 0
"""
