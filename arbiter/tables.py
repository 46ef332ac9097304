"""The evaluation service's input tables and how to read them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("model_deployments", "eval_runs", "prompt_records", "model_replies", "rubric_marks")


@dataclass(frozen=True)
class EvalTables:
    """The tables of an evaluation store. A live evaluation needs no stored replies, and marks only serve audits.

    ``deployments`` is the fixed, tiny endpoint list (safe to broadcast); every other
    table grows with the number of records evaluated.
    """

    deployments: DataFrame
    runs: DataFrame
    records: DataFrame
    replies: DataFrame | None = None
    marks: DataFrame | None = None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str) -> EvalTables:
    """Read the tables stored as ``<folder>/<name>.parquet``."""
    return EvalTables(
        deployments=read_table(spark, folder, "model_deployments"),
        runs=read_table(spark, folder, "eval_runs"),
        records=read_table(spark, folder, "prompt_records"),
        replies=read_table(spark, folder, "model_replies"),
        marks=read_table(spark, folder, "rubric_marks"),
    )
