"""Named queries over stage files of earlier runs, each ``f(spark, root) -> DataFrame``.

Queries that take a run use the run with the smallest id unless told
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators import counts, stage_model
from twofold.operators.snapshots import utc_day
from twofold.operators.split import split_halves_by_id
from twofold.plans import table_jobs, tables
from twofold.plans.model import POOLED, build_stages, stages_from_halves
from twofold.plans.model_queries import RECORD_CHAIN_SQL, VALID_RECORDS_SQL
from twofold.session import scratch_path
from twofold.sources import stage as stage_src
from twofold.sources.model_text import write_model_tsv as write_model_text
from twofold.sources.records import valid_records
from twofold.streaming.versioned import VersionedTable

# --- DuckDB statements of the stage readers -------------------------------

JAVA_DOUBLE_RE = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
UINT_RE = r"[0-9]+"


def _positions_sql(layout: str) -> str:
    return rf"""
pos AS (
  SELECT DISTINCT run_id, layout, part_file, line_no, line FROM stage_lines WHERE layout = '{layout}'
),
f AS (SELECT *, string_split(line, chr(9)) AS f FROM pos),
g AS (SELECT *, f[1] AS head, f[2] AS tail, string_split(f[1], ':') AS hp, string_split(f[2], ':') AS tp
      FROM f WHERE len(f) = 2)"""


def _uint(x: str) -> str:
    return f"(regexp_full_match({x}, '{UINT_RE}') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


SCAN_HALF_COUNTS_SQL = (
    "WITH "
    + _positions_sql("half_counts")
    + f"""
SELECT run_id, part_file, line_no, head AS ngram, CAST(tp[1] AS BIGINT) AS c0, CAST(tp[2] AS BIGINT) AS c1
FROM g WHERE len(tp) = 2 AND {_uint('tp[1]')} AND {_uint('tp[2]')}"""
)

SCAN_CLASS_STATS_SQL = (
    "WITH "
    + _positions_sql("class_stats")
    + f"""
SELECT run_id, part_file, line_no, CAST(hp[1] AS INTEGER) AS half, CAST(hp[2] AS BIGINT) AS r,
       CAST(tp[1] AS BIGINT) AS t_r, CAST(tp[2] AS BIGINT) AS n_r
FROM g WHERE len(hp) = 2 AND hp[1] IN ('0', '1') AND {_uint('hp[2]')}
  AND len(tp) = 2 AND {_uint('tp[1]')} AND {_uint('tp[2]')}"""
)

SCAN_CLASS_PROBS_SQL = (
    "WITH "
    + _positions_sql("class_probs")
    + f"""
SELECT run_id, part_file, line_no, CAST(head AS BIGINT) AS r, CAST(tail AS DOUBLE) AS p
FROM g WHERE {_uint('head')} AND regexp_full_match(tail, '{JAVA_DOUBLE_RE}')"""
)

SCAN_SCORED_SQL = (
    "WITH "
    + _positions_sql("scored")
    + f"""
SELECT run_id, part_file, line_no, head AS ngram, CAST(tail AS DOUBLE) AS p
FROM g WHERE regexp_full_match(tail, '{JAVA_DOUBLE_RE}') AND isfinite(CAST(tail AS DOUBLE))"""
)

FIRST_RUN_SQL = "(SELECT min(run_id) FROM stage_lines)"

ENTRIES_SQL = f"entries AS (SELECT * FROM ({SCAN_HALF_COUNTS_SQL}) WHERE run_id = {FIRST_RUN_SQL})"

ENTRY_CLASSES_SQL = r"""
unp AS (
  SELECT 0 AS half, c0 AS r, c1 AS other FROM entries WHERE c0 <> 0
  UNION ALL SELECT 1, c1, c0 FROM entries WHERE c1 <> 0
),
stats AS (SELECT half, r, CAST(SUM(other) AS BIGINT) AS t_r, CAST(COUNT(*) AS BIGINT) AS n_r FROM unp GROUP BY half, r),
total AS (SELECT CAST(COALESCE(SUM(c0 + c1), 0) AS BIGINT) AS n_total FROM entries),
classes AS (
  SELECT r, CAST(SUM(t_r) AS BIGINT) AS t_r, CAST(SUM(n_r) AS BIGINT) AS n_r FROM stats GROUP BY r
),
probs AS (
  SELECT r, t_r, n_r, CASE WHEN n_total = 0 THEN 0.0
         ELSE (CAST(t_r AS DOUBLE) / CAST(n_r AS DOUBLE)) / CAST(n_total AS DOUBLE) END AS p
  FROM classes, total
)"""

ENTRY_MODEL_SQL = r"""
scored AS (SELECT e.ngram, COALESCE(p.p, 0.0) AS p FROM entries e LEFT JOIN probs p ON p.r = e.c0 + e.c1),
ctx AS (SELECT ngram, p, string_split(rtrim(ngram, ' '), ' ') AS parts FROM scored)
SELECT ngram, parts[1] AS w1, parts[2] AS w2, p FROM ctx WHERE len(parts) >= 2
ORDER BY w1, w2, p DESC, ngram"""

ESTIMATE_CLASSES_JOB_SQL = "WITH " + ENTRIES_SQL + "," + ENTRY_CLASSES_SQL + "\nSELECT r, t_r, n_r, p FROM probs"

RESUME_MODEL_FROM_STAGE_SQL = "WITH " + ENTRIES_SQL + "," + ENTRY_CLASSES_SQL + "," + ENTRY_MODEL_SQL

SCORE_AND_ORDER_JOB_SQL = (
    "WITH "
    + ENTRIES_SQL
    + f""",
stored AS (SELECT * FROM ({SCAN_CLASS_PROBS_SQL}) WHERE run_id = {FIRST_RUN_SQL} AND isfinite(p)),
probs AS (SELECT r, min(p) AS p FROM stored GROUP BY r),"""
    + ENTRY_MODEL_SQL
)

COUNT_HALVES_JOB_SQL = RECORD_CHAIN_SQL + "\nSELECT h.ngram, h.c0, h.c1, t.n_total FROM halves h, total t"

WRITE_STAGE_ROUND_TRIP_SQL = (
    RECORD_CHAIN_SQL
    + "\nSELECT ngram, c0, c1 FROM halves WHERE NOT (contains(ngram, chr(9)) OR contains(ngram, chr(10)) OR contains(ngram, chr(13)))"
)

INCREMENTAL_HALF_COUNTS_MERGE_SQL = (
    "WITH "
    + ENTRIES_SQL
    + ","
    + VALID_RECORDS_SQL.replace(
        "WHERE ngram IS NOT NULL",
        "WHERE loaded_at >= (SELECT date_trunc('day', max(loaded_at)) FROM ngram_records) AND ngram IS NOT NULL",
    )
    + r""",
prior AS (SELECT ngram, SUM(c0) AS c0, SUM(c1) AS c1 FROM entries GROUP BY ngram),
new AS (
  SELECT ngram, COALESCE(SUM(CASE WHEN half = 0 THEN cnt END), 0) AS c0,
         COALESCE(SUM(CASE WHEN half = 1 THEN cnt END), 0) AS c1
  FROM valid GROUP BY ngram
)
SELECT COALESCE(p.ngram, n.ngram) AS ngram,
       CAST(COALESCE(p.c0, 0) + COALESCE(n.c0, 0) AS BIGINT) AS c0,
       CAST(COALESCE(p.c1, 0) + COALESCE(n.c1, 0) AS BIGINT) AS c1
FROM prior p FULL OUTER JOIN new n ON p.ngram = n.ngram"""
)

VALIDATE_STAGE_LINES_SQL = rf"""
WITH rows AS (SELECT run_id, layout, COUNT(*) AS n FROM stage_lines GROUP BY run_id, layout),
pos AS (SELECT DISTINCT run_id, layout, part_file, line_no, line FROM stage_lines),
f AS (SELECT *, string_split(line, chr(9)) AS f FROM pos),
g AS (SELECT *, len(f) = 2 AS one_tab, f[1] AS head, f[2] AS tail,
             string_split(f[1], ':') AS hp, string_split(f[2], ':') AS tp FROM f),
chk AS (
  SELECT run_id, layout,
    CASE layout
      WHEN 'half_counts' THEN one_tab AND len(tp) = 2 AND {_uint('tp[1]')} AND {_uint('tp[2]')}
      WHEN 'class_stats' THEN one_tab AND len(hp) = 2 AND hp[1] IN ('0', '1') AND {_uint('hp[2]')}
                              AND len(tp) = 2 AND {_uint('tp[1]')} AND {_uint('tp[2]')}
      WHEN 'class_probs' THEN one_tab AND {_uint('head')} AND regexp_full_match(tail, '{JAVA_DOUBLE_RE}')
      WHEN 'scored' THEN one_tab AND regexp_full_match(tail, '{JAVA_DOUBLE_RE}') AND isfinite(TRY_CAST(tail AS DOUBLE))
      ELSE TRUE END AS ok,
    CASE WHEN layout IN ('class_probs', 'scored') AND one_tab AND regexp_full_match(tail, '{JAVA_DOUBLE_RE}')
         THEN NOT isfinite(TRY_CAST(tail AS DOUBLE)) ELSE FALSE END AS nf
  FROM g
)
SELECT c.run_id, c.layout, CAST(COUNT(*) AS BIGINT) AS positions, CAST(max(r.n) - COUNT(*) AS BIGINT) AS repeated,
       CAST(COUNT(*) FILTER (WHERE NOT COALESCE(ok, FALSE)) AS BIGINT) AS malformed,
       CAST(COUNT(*) FILTER (WHERE COALESCE(nf, FALSE)) AS BIGINT) AS non_finite
FROM chk c JOIN rows r ON r.run_id = c.run_id AND r.layout = c.layout
GROUP BY c.run_id, c.layout"""

MODEL_DIFF_RUNS_SQL = (
    RECORD_CHAIN_SQL
    + f""",
old_rows AS (SELECT * FROM ({SCAN_SCORED_SQL}) WHERE run_id = {FIRST_RUN_SQL}),
old AS (
  SELECT ngram, max(p) AS old_p FROM old_rows
  WHERE len(string_split(rtrim(ngram, ' '), ' ')) >= 2 GROUP BY ngram
)
SELECT COALESCE(o.ngram, m.ngram) AS ngram, o.old_p, m.p AS new_p,
       CASE WHEN o.old_p IS NULL THEN 'added' WHEN m.p IS NULL THEN 'removed'
            WHEN abs(o.old_p - m.p) > 1e-9 * greatest(abs(o.old_p), abs(m.p)) THEN 'changed' ELSE 'same' END AS status
FROM old o FULL OUTER JOIN model m ON o.ngram = m.ngram"""
)


# --- queries ----------------------------------------------------------------


def scan_stage_half_counts(spark: SparkSession, root: str) -> DataFrame:
    """Typed half-count lines of every run; the malformed count per run is stored beside them."""
    lines = tables.stage_lines(spark, root)
    table_jobs.write_new_table(
        stage_src.malformed_per_run(lines, stage_src.HALF_COUNTS), scratch_path(spark, "half-counts-malformed")
    )
    return stage_src.scan_stage(lines, stage_src.HALF_COUNTS)


def scan_stage_class_stats(spark: SparkSession, root: str) -> DataFrame:
    return stage_src.scan_stage(tables.stage_lines(spark, root), stage_src.CLASS_STATS)


def scan_stage_class_probs(spark: SparkSession, root: str) -> DataFrame:
    return stage_src.scan_stage(tables.stage_lines(spark, root), stage_src.CLASS_PROBS)


def scan_stage_scored(spark: SparkSession, root: str) -> DataFrame:
    return stage_src.scan_stage(tables.stage_lines(spark, root), stage_src.SCORED)


def validate_stage_lines(spark: SparkSession, root: str) -> DataFrame:
    return stage_src.validate_stage_lines(tables.stage_lines(spark, root))


def _record_halves(spark: SparkSession, root: str) -> DataFrame:
    return counts.half_counts(split_halves_by_id(valid_records(tables.records(spark, root))))


def count_halves_job(spark: SparkSession, root: str) -> DataFrame:
    """First stage: half counts and N stored as stage tables; rows with N repeated on each."""
    return table_jobs.count_halves_stage(_record_halves(spark, root), scratch_path(spark, "count-halves"))


def estimate_classes_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Middle stage from a run's stored half counts: class statistics and probabilities, stored."""
    lines = tables.stage_lines(spark, root)
    run = run_id if run_id is not None else stage_model.first_run(lines)
    entries = stage_model.run_entries(lines, run)
    return table_jobs.estimate_classes_stage(entries, scratch_path(spark, "estimate-classes"))


def score_and_order_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Last stages from a run's stored half counts and class probabilities: scores and model text, stored."""
    lines = tables.stage_lines(spark, root)
    run = run_id if run_id is not None else stage_model.first_run(lines)
    entries = stage_model.run_entries(lines, run)
    probs = stage_model.stored_class_probs(lines, run)
    return table_jobs.score_and_order_stage(entries, probs, scratch_path(spark, "score-and-order"))


def incremental_half_counts_merge(spark: SparkSession, root: str, run_id: str | None = None, cutoff=None) -> DataFrame:
    """A run's stored half counts plus the records loaded since ``cutoff``.

    The run's half counts are stored as version 0 of a versioned table and
    the new records' half counts merged in as version 1, in one commit;
    merging batch 1 again would find it done and add nothing.  The default
    cutoff is the start of the last UTC day that has loads.
    """
    lines = tables.stage_lines(spark, root)
    run = run_id if run_id is not None else stage_model.first_run(lines)
    records = tables.records(spark, root)
    if cutoff is None:
        cut = records.agg(F.timestamp_seconds(F.unix_date(utc_day(F.max("loaded_at"))).cast("bigint") * 86400)).scalar()
    else:
        cut = F.lit(cutoff).cast("timestamp")
    new = counts.half_counts(split_halves_by_id(valid_records(records.where(F.col("loaded_at") >= cut))))
    prior = stage_model.run_entries(lines, run).select("ngram", "c0", "c1")
    stored = VersionedTable(spark, scratch_path(spark, "stored-half-counts"))
    table_jobs.merge_half_counts_batch(stored, 0, prior)
    return table_jobs.merge_half_counts_batch(stored, 1, new)


def write_stage_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Half counts written as a text stage to a new folder and read back.

    N-grams that a text line cannot hold are stored as Parquet in ``<folder>-refused``.
    """
    path = scratch_path(spark, "half-counts-stage")
    refused = stage_src.write_stage(_record_halves(spark, root), path, stage_src.HALF_COUNTS)
    refused.write.parquet(f"{path}-refused")
    return stage_src.read_stage_text(spark, path, stage_src.HALF_COUNTS)


def write_model_tsv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the model as text lines to a new folder; return the lines with their 1-based positions.

    ``path`` defaults to a new folder under the checkpoint folder.  N-grams
    that a text line cannot hold are left out and stored as Parquet in ``<path>-rejected``.
    """
    model = build_stages(split_halves_by_id(valid_records(tables.records(spark, root))), POOLED).model()
    path = path or scratch_path(spark, "model-tsv")
    text = write_model_text(model, path)
    text.rejected.write.parquet(f"{path}-rejected")
    return text.lines


def model_diff_runs(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    lines = tables.stage_lines(spark, root)
    run = run_id if run_id is not None else stage_model.first_run(lines)
    model = stages_from_halves(_record_halves(spark, root)).model()
    return stage_model.model_diff(stage_model.old_scores(lines, run), model)
