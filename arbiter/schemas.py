"""Declared schemas. Nothing read by the jobs is schema-inferred."""

from pyspark.sql import types as T

MESSAGES = T.ArrayType(
    T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])
)
REFERENCE_ANSWER = T.StructType([T.StructField("answer", T.StringType())])

#: One JSON Lines record of an input file.
RECORD_LINE = T.StructType(
    [T.StructField("messages", MESSAGES), T.StructField("reference_answer", REFERENCE_ANSWER)]
)

SCORE_SERIES = ("reference_answer_score", "base_answer_score", "fine_tuned_answer_score")
REASONING_FIELDS = (
    "reference_answer_scoring_reasoning",
    "base_answer_scoring_reasoning",
    "fine_tuned_answer_scoring_reasoning",
)
CANDIDATES = ("reference_answer", "base_answer", "fine_tuned_answer")

#: Columns of the scores table, after the run and record keys.
VERDICT_FIELDS = ("best_answer",) + SCORE_SERIES + REASONING_FIELDS

SCORES = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("record_index", T.LongType())]
    + [T.StructField("best_answer", T.StringType())]
    + [T.StructField(s, T.DoubleType()) for s in SCORE_SERIES]
    + [T.StructField(r, T.StringType()) for r in REASONING_FIELDS]
)

DEAD_LETTERS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("line", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("ft_response", T.StringType()),
        T.StructField("pv_response", T.StringType()),
        T.StructField("evaluation_response", T.StringType()),
    ]
)

REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("record_index", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("deployment_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("content", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("latency_ms", T.LongType()),
    ]
)
REPLY_COLUMNS = tuple(f.name for f in REPLIES.fields)

STAGES = ("fine_tuned", "base", "judge")
