"""Checks of run settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_ISSUES = ("negative_limit", "not_ended", "ends_before_start", "unknown_deployment", "ft_role_mismatch", "pv_role_mismatch")


def validate_runs(runs: DataFrame, deployments: DataFrame) -> DataFrame:
    """Runs the evaluation must reject (negative limit, unknown endpoint) or treat as unfinished."""
    roles = F.broadcast(deployments.select("deployment_id", "role"))
    r = runs
    for prefix, col in (("ft", "ft_deployment_id"), ("pv", "pv_deployment_id"), ("judge", "judge_deployment_id")):
        r = r.join(
            roles.select(F.col("deployment_id").alias(col), F.col("role").alias(f"{prefix}_role")), col, "left"
        )
    unknown = F.col("ft_role").isNull() | F.col("pv_role").isNull() | F.col("judge_role").isNull()
    checks = {
        "negative_limit": F.coalesce(F.col("max_records") < 0, F.lit(False)),
        "not_ended": F.col("ended_at").isNull(),
        "ends_before_start": F.coalesce(F.col("ended_at") < F.col("started_at"), F.lit(False)),
        "unknown_deployment": unknown,
        "ft_role_mismatch": F.coalesce(F.col("ft_role") != "fine_tuned", F.lit(True)),
        "pv_role_mismatch": F.coalesce(F.col("pv_role") != "base", F.lit(True)),
    }
    issues = F.filter(F.array(*[F.when(checks[k], F.lit(k)) for k in RUN_ISSUES]), lambda x: x.isNotNull())
    out = r.select("run_id", issues.alias("issues"))
    return out.where(F.size("issues") > 0).withColumn(
        "rejected", F.array_contains("issues", "negative_limit") | F.array_contains("issues", "unknown_deployment")
    )


# Reference SQL (DuckDB) of ``validate_runs``.
RUN_CHECKS_SQL = """
WITH c AS (
  SELECT r.run_id, list_filter([
      CASE WHEN r.max_records < 0 THEN 'negative_limit' END,
      CASE WHEN r.ended_at IS NULL THEN 'not_ended' END,
      CASE WHEN r.ended_at < r.started_at THEN 'ends_before_start' END,
      CASE WHEN f.role IS NULL OR p.role IS NULL OR j.role IS NULL THEN 'unknown_deployment' END,
      CASE WHEN f.role IS DISTINCT FROM 'fine_tuned' THEN 'ft_role_mismatch' END,
      CASE WHEN p.role IS DISTINCT FROM 'base' THEN 'pv_role_mismatch' END], lambda x: x IS NOT NULL) AS issues
  FROM eval_runs r
  LEFT JOIN model_deployments f ON f.deployment_id = r.ft_deployment_id
  LEFT JOIN model_deployments p ON p.deployment_id = r.pv_deployment_id
  LEFT JOIN model_deployments j ON j.deployment_id = r.judge_deployment_id)
SELECT run_id, issues, list_contains(issues, 'negative_limit') OR list_contains(issues, 'unknown_deployment') AS rejected
FROM c WHERE len(issues) > 0
"""
