"""Result artifacts of an evaluation: scores and answers as CSV, dead letters as JSON.

The CSV options keep pandas-written text intact: fields are quoted with ``"`` and
quotes doubled, white space is never trimmed, and multi-line fields are read
back with ``multiLine``. Empty strings are written like NULL and so read back as
NULL, as the results viewer has always read them. Multi-line CSV cannot be
split for reading, so CSV is the export format; the Parquet tables written by
the evaluation are the working copy.

Each artifact is one dataset partitioned by ``run_id`` (``<root>/run_id=<id>/``),
written to a folder that must not exist yet; nothing already stored is replaced.

Files are found, read and matched with their headers as tables, so any number of
runs can be read without their paths passing through the driver program.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from arbiter.schemas import DEAD_LETTERS, SCORES
from arbiter.storage import qualified, scanned_file

log = logging.getLogger(__name__)

CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE"}

RUN_FROM_PATH = r"run_id=(-?\d+)"
BAD_RESPONSE_FILE = T.StructType([f for f in DEAD_LETTERS.fields if f.name != "run_id"])


# ------------------------------------------------------------------ writing
#: Records whose rows share a file. Runs with more records are written by several tasks.
RECORDS_PER_FILE = 1_000_000


def _per_run_writer(df: DataFrame, position: str, records_per_file: int):
    """A writer of one folder per run, split by record position so that no task writes a whole large run."""
    part = F.floor(F.col(position) / records_per_file)
    return df.repartition("run_id", part).write.mode("errorifexists").partitionBy("run_id")


def write_csv(df: DataFrame, root: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``df`` as headed CSV per run below ``root``: one file, or several for a run with more records."""
    _per_run_writer(df, "record_index", records_per_file).options(**CSV_WRITE).csv(root)


def write_scores_csv(scores: DataFrame, root: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    write_csv(scores.select(*[f.name for f in SCORES.fields]), root, records_per_file)


def answers_for_export(answers: DataFrame) -> DataFrame:
    """Nested columns as JSON text (NULL fields written as null), ready for a flat file."""
    return answers.select(
        "run_id", "record_index",
        F.to_json("messages", {"ignoreNullFields": "false"}).alias("messages_json"),
        F.to_json("reference_answer", {"ignoreNullFields": "false"}).alias("reference_answer_json"),
        "question", "instructions", "full_message", "context_chunks", "prior_answer", "reference_text",
        "fine_tuned_answer", "base_answer",
    )


def answers_for_export_columns() -> tuple[str, ...]:
    return (
        "run_id", "record_index", "messages_json", "reference_answer_json", "question", "instructions",
        "full_message", "context_chunks", "prior_answer", "reference_text", "fine_tuned_answer", "base_answer",
    )


def write_answers_csv(answers: DataFrame, root: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    write_csv(answers_for_export(answers), root, records_per_file)


def write_bad_responses(dead: DataFrame, root: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """One JSON object per dead letter; keys whose value is NULL are left out."""
    _per_run_writer(dead.select(*[f.name for f in DEAD_LETTERS.fields]), "line", records_per_file).option(
        "ignoreNullFields", "true"
    ).json(root)


# ------------------------------------------------------------------ listing
def norm_path(c: F.Column) -> F.Column:
    """A path without its ``file:`` scheme, so listings and scans compare equal."""
    return F.regexp_replace(c, r"^file:/+", "/")


def _files(spark: SparkSession, kind: str, path: str, glob: str, schema: str | T.StructType | None = None, **options: str) -> DataFrame | None:
    """Rows of all files below ``path`` (which may hold wildcards) whose name matches ``glob``; None if there is none."""
    reader = spark.read.format(kind).options(recursiveFileLookup="true", pathGlobFilter=glob, ignoreCorruptFiles="true", **options)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Normalised paths of files below ``root`` (recursively) matching ``glob``; contents are not read."""
    listing = _files(spark, "binaryFile", root, glob)
    if listing is None:
        return spark.createDataFrame([], "path string")
    return listing.select(norm_path(F.col("path")).alias("path")).where(~F.element_at(F.split("path", "/"), -1).rlike(r"^[_.]"))


def _below(spark: SparkSession, root: str) -> F.Column:
    """The parts of ``path`` below ``root``."""
    start = len(re.sub(r"^file:/+", "/", qualified(spark, root)).rstrip("/")) + 2
    return F.split(F.substring(F.col("path"), start, 1 << 30), "/")


def first_lines(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """The first line of each file that has one."""
    text = _files(spark, "text", path, glob)
    if text is None:
        return spark.createDataFrame([], "path string, first_line string")
    lines = text.select(
        "value", norm_path(scanned_file()).alias("path"),
        F.col("_metadata.file_block_start").alias("b"), F.monotonically_increasing_id().alias("_mid"),
    )
    return lines.where(F.col("b") == 0).groupBy("path").agg(F.min_by("value", "_mid").alias("first_line"))


def log_problems(problems: DataFrame, most: int = 100) -> None:
    """Log missing and unreadable files, the first ``most`` by name."""
    for p in problems.orderBy("path").take(most):
        log.warning("%s: %s", p.problem, p.path)


# ------------------------------------------------------------------ reading
#: Columns that a scores file may have; what it holds beyond them is not read.
MAX_COLUMNS = 40


def read_scores_csv(
    spark: SparkSession, root: str, schema: T.StructType = SCORES, run_id_pattern: str = RUN_FROM_PATH
) -> tuple[DataFrame, DataFrame]:
    """Every score row of every readable headed CSV below ``root``, cast by column name.

    ``run_id`` comes from each file's path. All files are read in one scan, their columns by position; each file's
    header, joined by path, says which position holds which column. Columns a file lacks are NULL and score text
    that is not a number is NULL. A file whose header has no ``record_index`` or names a column twice is not a
    scores file: it is listed in the second result (``path``, ``problem``) and skipped.
    """
    names = F.transform(F.split(F.rtrim("first_line", F.lit("\r")), ","), lambda c: F.trim(c, F.lit('"')))
    headers = first_lines(spark, root, "*.csv").select("path", names.alias("names"))
    readable = F.array_contains("names", "record_index") & (F.size(F.array_distinct("names")) == F.size("names"))
    problems = list_files(spark, root, "*.csv").join(headers.where(readable), "path", "left_anti").select(
        "path", F.lit("unreadable scores file").alias("problem"))

    places = [f"c{i}" for i in range(MAX_COLUMNS)]
    raw = _files(spark, "csv", root, "*.csv", ", ".join(f"{c} string" for c in places), **CSV_READ)
    if raw is None:
        return spark.createDataFrame([], schema), problems
    rows = raw.select(norm_path(scanned_file()).alias("path"), F.array(*places).alias("values")).join(headers.where(readable), "path")

    def column(f: T.StructField) -> F.Column:
        if f.name == "run_id":
            return F.regexp_extract("path", run_id_pattern, 1).try_cast("bigint").alias("run_id")
        at = F.array_position("names", f.name)
        return F.when(at > 0, F.try_element_at("values", at.cast("int"))).try_cast(f.dataType).alias(f.name)

    return rows.select(*[column(f) for f in schema.fields]), problems


def read_json_files(spark: SparkSession, root: str, glob: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Objects of JSON files that hold one array each (over any lines) or one object per line, with their ``path``.

    A file that is neither, or holds a part that is not JSON, is listed in the second result and skipped.
    """
    first = F.substring(F.ltrim("first_line", F.lit(" \t\r\n\ufeff")), 1, 1)
    kinds = first_lines(spark, root, glob).select("path", (first == "[").alias("is_array"), first.isin("[", "{").alias("is_json"))
    with_rest = T.StructType([*schema.fields, T.StructField("_rest", T.StringType())])
    rows = []
    for is_array in (True, False):
        raw = _files(spark, "json", root, glob, with_rest, multiLine=str(is_array).lower(), columnNameOfCorruptRecord="_rest")
        if raw is None:
            nothing = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("path", T.StringType())]))
            return nothing, spark.createDataFrame([], "path string, problem string")
        keyed = raw.select("*", norm_path(scanned_file()).alias("path"))
        rows.append(keyed.join(kinds.where(F.col("is_json") & (F.col("is_array") == is_array)).select("path"), "path", "left_semi"))
    both = rows[0].unionByName(rows[1])
    # Values of another type than declared are NULL; only text that is no JSON leaves every field NULL.
    no_json = F.col("_rest").isNotNull() & F.coalesce(*[F.col(f.name).cast("string") for f in schema.fields]).isNull()
    broken = both.where(no_json & ~_is_json(F.col("_rest"))).select("path").distinct()
    unreadable = kinds.where(~F.coalesce("is_json", F.lit(False))).select("path").unionByName(broken)
    problems = unreadable.select("path", F.lit("unreadable JSON file").alias("problem"))
    return both.join(broken, "path", "left_anti").select(*[f.name for f in schema.fields], "path"), problems


def _is_json(text: F.Column) -> F.Column:
    return F.try_parse_json(text).isNotNull()


def read_bad_responses(spark: SparkSession, root: str, glob: str = "*.json", run_id_pattern: str = RUN_FROM_PATH) -> DataFrame:
    """Dead letters from JSON files below ``root``, ``run_id`` from each file's path.

    A run without a file contributes nothing and is no error; unreadable files are logged and skipped.
    """
    rows, problems = read_json_files(spark, root, glob, BAD_RESPONSE_FILE)
    log_problems(problems)
    return rows.select(
        F.regexp_extract("path", run_id_pattern, 1).try_cast("bigint").alias("run_id"), *[f.name for f in BAD_RESPONSE_FILE.fields])


def folders_without(spark: SparkSession, root: str, file: str, problem: str) -> DataFrame:
    """Folders directly below ``root`` that hold files, but none with ``file`` in its path, as problems."""
    files = list_files(spark, root).withColumn("part", _below(spark, root)).where(F.size("part") >= 2)
    found = F.contains(F.array_join(F.slice("part", 2, F.size("part")), "/"), F.lit(file))
    folders = files.groupBy(F.col("part")[0].alias("path")).agg(F.max(found).alias("found"))
    return folders.where("not found").select("path", F.lit(problem).alias("problem"))


def scan_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all runs saved below ``root``, a folder each; missing and unreadable files are logged and skipped."""
    rows, problems = read_scores_csv(spark, root)
    log_problems(problems.unionByName(folders_without(spark, root, ".csv", "no scores file")))
    return rows


RESULT_FOLDER_NAMES = ("results", "test_results", "evaluation_results", "output")


def is_result_folder(name: F.Column) -> F.Column:
    low = F.lower(name)
    return low.isin(*RESULT_FOLDER_NAMES) | low.contains("result")


def run_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Result folders directly below ``root`` and the data rows of each file in them.

    A folder is a result folder when its name is one of the fixed names or its
    lower-cased name contains "result". ``n_rows`` counts CSV rows without the
    header, and JSON array elements or JSON lines.
    """
    files = list_files(spark, root).select("path", _below(spark, root).alias("part")).where(F.size("part") >= 2)
    found = files.select("path", F.col("part")[0].alias("run"), F.col("part")[1].alias("artifact")).where(is_result_folder(F.col("run")))
    paths = read_json_files(spark, root, "*.{json,JSON}", BAD_RESPONSE_FILE)[0].select("path")
    tables = _files(spark, "csv", root, "*.{csv,CSV}", "first string", **CSV_READ)
    if tables is not None:
        paths = paths.unionByName(tables.select(norm_path(scanned_file()).alias("path")))
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    return found.join(counts, "path", "left").groupBy("run", "artifact").agg(
        F.sum(F.coalesce("n", F.lit(0))).cast("bigint").alias("n_rows"))
