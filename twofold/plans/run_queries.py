"""Named queries over the folders of finished and stopped model runs, each ``f(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.plans.jobs import read_run_model, run_merge_job
from twofold.plans.model_queries import MODEL_ORDER_SQL, SCORING_SQL
from twofold.plans.stage_queries import SCAN_HALF_COUNTS_SQL
from twofold.session import scratch_path
from twofold.sources.model_text import report_model_lines, scan_model_lines

RUN_STAGES = ["half_counts", "class_stats", "class_probs", "scored", "model"]

RUN_STAGE_STATUS_SQL = f"""
WITH stages AS (SELECT unnest({RUN_STAGES}) AS stage),
done AS (SELECT run_id, stage, max(attempt) AS attempt FROM run_files WHERE file_name = '_SUCCESS' GROUP BY ALL)
SELECT r.run_id, s.stage, d.attempt IS NOT NULL AS complete, d.attempt AS current_attempt
FROM (SELECT DISTINCT run_id FROM run_files) r CROSS JOIN stages s
LEFT JOIN done d ON d.run_id = r.run_id AND d.stage = s.stage"""

MODEL_TEXT_SCAN_SQL = r"""
WITH placed AS (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY part_file, line_no, line_id) AS position,
         string_split(line, chr(9)) AS f
  FROM model_lines
),
good AS (
  SELECT run_id, position, f[1] AS ngram, CAST(f[2] AS DOUBLE) AS p, string_split(rtrim(f[1], ' '), ' ') AS w
  FROM placed WHERE len(f) = 2 AND regexp_full_match(f[2], '[0-9]+\.[0-9]+(E-?[0-9]+)?')
)
SELECT run_id, position, ngram, CASE WHEN len(w) > 1 THEN w[1] END AS w1, CASE WHEN len(w) > 1 THEN w[2] END AS w2, p
FROM good WHERE isfinite(p)"""

MODEL_TEXT_REPORT_SQL = r"""
WITH f AS (SELECT run_id, string_split(line, chr(9)) AS f FROM model_lines)
SELECT run_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE len(f) < 2) AS no_score, COUNT(*) FILTER (WHERE len(f) > 2) AS extra_fields,
       COUNT(*) FILTER (WHERE len(f) = 2 AND NOT (regexp_full_match(f[2], '[0-9]+\.[0-9]+(E-?[0-9]+)?') AND isfinite(TRY_CAST(f[2] AS DOUBLE)))) AS bad_score
FROM f GROUP BY run_id"""

MERGE_RUNS_SQL = f"""
WITH entries AS ({SCAN_HALF_COUNTS_SQL}),
valid AS (SELECT ngram, c0 AS cnt, 0 AS half FROM entries UNION ALL SELECT ngram, c1, 1 FROM entries),{SCORING_SQL}{MODEL_ORDER_SQL}"""


def run_stage_status(spark: SparkSession, root: str) -> DataFrame:
    """Per run and stage, whether an attempt committed and the newest that did, as a resumed run decides."""
    files = spark.read.parquet(f"{root}/run_files.parquet")
    done = F.max(F.when(F.col("file_name") == "_SUCCESS", F.col("attempt"))).alias("current_attempt")
    attempts = files.groupBy("run_id", "stage").agg(done)
    runs = files.select("run_id").distinct().withColumn("stage", F.explode(F.array(*map(F.lit, RUN_STAGES))))
    joined = runs.join(attempts, ["run_id", "stage"], "left")
    return joined.select("run_id", "stage", F.col("current_attempt").isNotNull().alias("complete"), "current_attempt")


def model_text_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of models kept as text, with each line's place in its run."""
    return scan_model_lines(spark.read.parquet(f"{root}/model_lines.parquet"))


def model_text_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each stored model are malformed, and why."""
    return report_model_lines(spark.read.parquet(f"{root}/model_lines.parquet"))


def merge_runs_into_model(spark: SparkSession, root: str, run_ids: list[str] | None = None) -> DataFrame:
    """One prediction table from the half counts of several runs, stored as a new run."""
    output = scratch_path(spark, "merged-run")
    run_merge_job(spark, f"{root}/stage_lines.parquet", output, run_ids)
    return read_run_model(spark, output)
