"""Named queries over a built model: lookups, per-context statistics, health checks.

Each is ``f(spark, root) -> DataFrame``; DuckDB SQL for the same result
stands beside it where the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators import context as ctx_ops
from twofold.operators import diagnostics, sketches, snapshots
from twofold.operators.counts import total_frequency
from twofold.operators.split import split_halves_by_id
from twofold.plans import tables
from twofold.plans.model import ModelStages, build_stages
from twofold.plans.model_queries import RECORD_CHAIN_SQL
from twofold.sources.records import valid_records

RANKED_SQL = (
    RECORD_CHAIN_SQL
    + r""",
ranked AS (
  SELECT ngram, w1, w2, p,
         CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC, ngram) AS BIGINT) AS rank
  FROM model
)"""
)

TOP_K_CONTINUATIONS_SQL = RANKED_SQL + "\nSELECT w1, w2, rank, ngram, p FROM ranked WHERE rank <= 5"

ANSWER_CONTEXT_REQUESTS_SQL = (
    RANKED_SQL
    + r"""
SELECT q.request_id, m.rank, m.ngram, m.p
FROM context_requests q LEFT JOIN ranked m ON m.w1 = q.w1 AND m.w2 = q.w2 AND m.rank <= q.k"""
)

CONTEXT_SUMMARY_SQL = (
    RANKED_SQL
    + r"""
SELECT w1, w2, CAST(COUNT(*) AS BIGINT) AS n_next, SUM(p) AS p_sum, max(p) AS p_max,
       max(ngram) FILTER (WHERE rank = 1) AS best_ngram
FROM ranked GROUP BY w1, w2"""
)

NORMALIZED_NEXT_WORD_SQL = (
    RECORD_CHAIN_SQL
    + r"""
SELECT ngram, w1, w2, p, CASE WHEN s > 0 THEN p / s END AS q
FROM (SELECT *, SUM(p) OVER (PARTITION BY w1, w2) AS s FROM model)"""
)

CONTEXT_ENTROPY_SQL = (
    RECORD_CHAIN_SQL
    + r""",
normed AS (SELECT w1, w2, p, SUM(p) OVER (PARTITION BY w1, w2) AS s FROM model)
SELECT w1, w2, CAST(COUNT(*) AS BIGINT) AS n_next,
       CASE WHEN max(s) > 0 THEN greatest(-SUM(CASE WHEN p > 0 THEN (p / s) * log2(p / s) ELSE 0 END), 0.0) END AS entropy_bits
FROM normed GROUP BY w1, w2"""
)

MODEL_SUMMARY_SQL = (
    RECORD_CHAIN_SQL
    + r""",
mrows AS (
  SELECT m.ngram, m.p, f.r, pr.p AS cp, pr.r IS NOT NULL AS has_class
  FROM model m JOIN freq f ON f.ngram = m.ngram LEFT JOIN probs pr ON pr.r = f.r
)
SELECT (SELECT n_total FROM total) AS n_total,
       CAST(COUNT(*) AS BIGINT) AS model_rows,
       CAST(COUNT(*) FILTER (WHERE r = 1) AS BIGINT) AS rows_r1,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM probs) AS classes,
       max(r) AS max_r,
       CAST(COUNT(*) FILTER (WHERE NOT has_class) AS BIGINT) AS unclassed_rows,
       CAST(COUNT(*) FILTER (WHERE has_class AND cp = 0.0) AS BIGINT) AS zero_class_rows,
       COALESCE(SUM(p), 0.0) AS p_sum
FROM mrows"""
)

UNCLASSED_NGRAMS_SQL = (
    RECORD_CHAIN_SQL
    + "\nSELECT ngram, c0, c1, c0 + c1 AS r FROM halves WHERE c0 + c1 > 0 AND c0 + c1 NOT IN (SELECT r FROM probs)"
)

FREQUENT_NGRAMS_TOP_SQL = (
    RECORD_CHAIN_SQL
    + r"""
SELECT CAST(row_number() OVER (ORDER BY r DESC, ngram) AS BIGINT) AS rank, ngram, r, p
FROM scored ORDER BY r DESC, ngram LIMIT 100"""
)

HOT_CONTEXTS_SQL = (
    RECORD_CHAIN_SQL
    + r""",
per AS (
  SELECT m.w1, m.w2, CAST(COUNT(*) AS BIGINT) AS n_next, CAST(SUM(f.r) AS BIGINT) AS occurrences
  FROM model m JOIN freq f ON f.ngram = m.ngram GROUP BY m.w1, m.w2
)
SELECT CAST(row_number() OVER (ORDER BY n_next DESC, w1, w2) AS BIGINT) AS rank, w1, w2, n_next, occurrences
FROM per ORDER BY n_next DESC, w1, w2 LIMIT 20"""
)

HALF_BALANCE_CHECK_SQL = (
    RECORD_CHAIN_SQL
    + r""",
t AS (SELECT CAST(COALESCE(SUM(c0), 0) AS BIGINT) AS t0, CAST(COALESCE(SUM(c1), 0) AS BIGINT) AS t1 FROM halves),
per AS (SELECT half, CAST(SUM(r * n_r) AS BIGINT) AS class_mass, CAST(SUM(t_r) AS BIGINT) AS held_out FROM stats GROUP BY half),
hs AS (SELECT 0 AS half UNION ALL SELECT 1)
SELECT CAST(hs.half AS INTEGER) AS half,
       CASE WHEN hs.half = 0 THEN t.t0 ELSE t.t1 END AS half_total,
       CAST(COALESCE(per.class_mass, 0) AS BIGINT) AS class_mass,
       CAST(COALESCE(per.held_out, 0) AS BIGINT) AS held_out,
       CASE WHEN hs.half = 0 THEN t.t1 ELSE t.t0 END AS other_total,
       COALESCE(per.class_mass, 0) = CASE WHEN hs.half = 0 THEN t.t0 ELSE t.t1 END
         AND COALESCE(per.held_out, 0) <= CASE WHEN hs.half = 0 THEN t.t1 ELSE t.t0 END AS ok
FROM hs CROSS JOIN t LEFT JOIN per ON per.half = hs.half"""
)


def _year_range_chain(first: int, last: int) -> str:
    return RECORD_CHAIN_SQL.replace(
        "WHERE ngram IS NOT NULL AND match_count IS NOT NULL AND match_count >= 0",
        f"WHERE year BETWEEN {first} AND {last} AND ngram IS NOT NULL AND match_count IS NOT NULL AND match_count >= 0",
    )


MODEL_FOR_YEAR_RANGE_SQL = _year_range_chain(1950, 2019) + "\nSELECT ngram, w1, w2, p FROM model ORDER BY w1, w2, p DESC, ngram"

HELD_OUT_EVALUATION_SQL = (
    RECORD_CHAIN_SQL.replace(
        "WHERE ngram IS NOT NULL AND match_count IS NOT NULL AND match_count >= 0",
        "WHERE year < 2000 AND ngram IS NOT NULL AND match_count IS NOT NULL AND match_count >= 0",
    )
    + r""",
test AS (
  SELECT ngram, match_count FROM ngram_records
  WHERE year >= 2000 AND ngram IS NOT NULL AND match_count IS NOT NULL AND match_count >= 0
    AND len(string_split(rtrim(ngram, ' '), ' ')) >= 2
),
joined AS (SELECT t.match_count, m.p FROM test t LEFT JOIN model m ON m.ngram = t.ngram)
SELECT CAST(COALESCE(SUM(match_count), 0) AS BIGINT) AS test_occurrences,
       CAST(COALESCE(SUM(match_count) FILTER (WHERE p > 0), 0) AS BIGINT) AS covered,
       CAST(COALESCE(SUM(match_count), 0) - COALESCE(SUM(match_count) FILTER (WHERE p > 0), 0) AS BIGINT) AS unseen,
       COALESCE(SUM(match_count * ln(p)) FILTER (WHERE p > 0), 0.0) AS log_likelihood
FROM joined"""
)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_records(tables.records(spark, root))


def _stages(spark: SparkSession, root: str) -> ModelStages:
    return build_stages(split_halves_by_id(_valid(spark, root)))


def _model(spark: SparkSession, root: str) -> DataFrame:
    """The model rows without the global sort, which lookups and aggregates do not need."""
    return _stages(spark, root).rows()


def top_k_continuations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ctx_ops.top_k_continuations(_model(spark, root), k)


def answer_context_requests(spark: SparkSession, root: str) -> DataFrame:
    return ctx_ops.answer_context_requests(tables.requests(spark, root), _model(spark, root))


def context_summary(spark: SparkSession, root: str) -> DataFrame:
    return ctx_ops.context_summary(_model(spark, root))


def normalized_next_word(spark: SparkSession, root: str) -> DataFrame:
    return ctx_ops.normalized_next_word(_model(spark, root))


def context_entropy(spark: SparkSession, root: str) -> DataFrame:
    return ctx_ops.context_entropy(_model(spark, root))


def hot_contexts(spark: SparkSession, root: str) -> DataFrame:
    stages = _stages(spark, root)
    return ctx_ops.hot_contexts(ctx_ops.extract_context(stages.scored))


def model_summary(spark: SparkSession, root: str) -> DataFrame:
    stages = _stages(spark, root)
    return diagnostics.model_summary(stages.scored, stages.probs, stages.n_total)


def unclassed_ngrams(spark: SparkSession, root: str) -> DataFrame:
    stages = _stages(spark, root)
    return diagnostics.unclassed_ngrams(stages.halves, stages.probs)


def frequent_ngrams_top(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.frequent_ngrams_top(_stages(spark, root).scored, 100)


def half_balance_check(spark: SparkSession, root: str) -> DataFrame:
    stages = _stages(spark, root)
    return diagnostics.half_balance_check(stages.halves, stages.stats)


def model_for_year_range(spark: SparkSession, root: str, first_year: int = 1950, last_year: int = 2019) -> DataFrame:
    """The model built only from records with ``first_year <= year <= last_year``."""
    records = _valid(spark, root).where(F.col("year").between(first_year, last_year))
    return build_stages(split_halves_by_id(records)).model()


def held_out_evaluation(spark: SparkSession, root: str, split_year: int = 2000) -> DataFrame:
    """Coverage and log-likelihood of later years' occurrences under a model of earlier years.

    Test occurrences are summed per n-gram before the join, so a hot n-gram
    meets the model as one row.
    """
    valid = _valid(spark, root)
    model = build_stages(split_halves_by_id(valid.where(F.col("year") < split_year))).rows()
    test = (
        ctx_ops.extract_context(valid.where(F.col("year") >= split_year))
        .groupBy("ngram")
        .agg(F.sum("match_count").alias("occ"))
    )
    joined = test.join(model.where(F.col("p") > 0).select("ngram", "p"), "ngram", "left")
    hit = F.col("p") > 0
    zero = F.lit(0).cast("bigint")
    return joined.agg(
        F.coalesce(F.sum("occ"), zero).alias("test_occurrences"),
        F.coalesce(F.sum(F.when(hit, F.col("occ"))), zero).alias("covered"),
        F.coalesce(F.sum(F.when(hit, F.col("occ") * F.log(F.col("p")))), F.lit(0.0)).alias("log_likelihood"),
    ).select(
        "test_occurrences",
        "covered",
        (F.col("test_occurrences") - F.col("covered")).alias("unseen"),
        "log_likelihood",
    )


def approx_distinct_ngrams(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_ngrams(_valid(spark, root))


def approx_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_heavy_hitters(_valid(spark, root))


def approx_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from twofold.operators.counts import half_counts

    halves = half_counts(split_halves_by_id(_valid(spark, root)))
    return sketches.approx_count_quantiles(total_frequency(halves))


def sampled_model_estimate(spark: SparkSession, root: str, fraction: float = 0.25, seed: int = 17) -> DataFrame:
    """A quick model from a Bernoulli sample of the records (the sample's own N).

    Sampling is the point of this query: it trades exactness for a pass
    over a fraction of the work after the scan.
    """
    sample = _valid(spark, root).sample(withReplacement=False, fraction=fraction, seed=seed)
    return build_stages(split_halves_by_id(sample)).model()


DAILY_MODEL_SNAPSHOTS_SQL = r"""
WITH days AS (
  SELECT DISTINCT CAST(timezone('UTC', loaded_at) AS DATE) AS day FROM ngram_records
),
valid AS (
  SELECT ngram, match_count AS cnt, CAST(((record_id % 2) + 2) % 2 AS INTEGER) AS half,
         CAST(timezone('UTC', loaded_at) AS DATE) AS day
  FROM ngram_records
  WHERE ngram IS NOT NULL AND match_count IS NOT NULL AND match_count >= 0
),
halves AS (
  SELECT d.day AS snap, v.ngram,
         CAST(COALESCE(SUM(CASE WHEN v.half = 0 THEN v.cnt END), 0) AS BIGINT) AS c0,
         CAST(COALESCE(SUM(CASE WHEN v.half = 1 THEN v.cnt END), 0) AS BIGINT) AS c1
  FROM days d JOIN valid v ON v.day <= d.day
  GROUP BY d.day, v.ngram
),
total AS (SELECT snap, CAST(SUM(c0 + c1) AS BIGINT) AS n_total FROM halves GROUP BY snap),
unpivoted AS (
  SELECT snap, 0 AS half, c0 AS r, c1 AS other FROM halves WHERE c0 <> 0
  UNION ALL
  SELECT snap, 1 AS half, c1 AS r, c0 AS other FROM halves WHERE c1 <> 0
),
pooled AS (SELECT snap, r, SUM(other) AS t_r, COUNT(*) AS n_r FROM unpivoted GROUP BY snap, r),
probs AS (
  SELECT p.snap, p.r, CASE WHEN t.n_total = 0 THEN 0.0
                      ELSE (CAST(p.t_r AS DOUBLE) / CAST(p.n_r AS DOUBLE)) / CAST(t.n_total AS DOUBLE) END AS p
  FROM pooled p JOIN total t USING (snap)
),
mrows AS (
  SELECT h.snap, h.c0 + h.c1 AS r, pr.p, pr.r IS NOT NULL AS has_class
  FROM halves h LEFT JOIN probs pr ON pr.snap = h.snap AND pr.r = h.c0 + h.c1
  WHERE len(string_split(rtrim(h.ngram, ' '), ' ')) >= 2
),
summary AS (
  SELECT snap, CAST(COUNT(*) AS BIGINT) AS model_rows,
         CAST(COUNT(*) FILTER (WHERE r = 1) AS BIGINT) AS rows_r1, max(r) AS max_r,
         CAST(COUNT(*) FILTER (WHERE NOT has_class) AS BIGINT) AS unclassed_rows,
         CAST(COUNT(*) FILTER (WHERE has_class AND p = 0.0) AS BIGINT) AS zero_class_rows,
         COALESCE(SUM(p), 0.0) AS p_sum
  FROM mrows GROUP BY snap
)
SELECT d.day, COALESCE(t.n_total, 0) AS n_total, COALESCE(s.model_rows, 0) AS model_rows,
       COALESCE(s.rows_r1, 0) AS rows_r1,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM probs pr WHERE pr.snap = d.day) AS classes,
       s.max_r, COALESCE(s.unclassed_rows, 0) AS unclassed_rows,
       COALESCE(s.zero_class_rows, 0) AS zero_class_rows, COALESCE(s.p_sum, 0.0) AS p_sum
FROM days d LEFT JOIN total t ON t.snap = d.day LEFT JOIN summary s ON s.snap = d.day"""


def daily_model_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Day by day, the summary of the model built from every record loaded so far."""
    records = tables.records(spark, root)
    return snapshots.daily_model_summaries(records, _dated_split(records))


def _dated_split(records: DataFrame) -> DataFrame:
    valid = valid_records(records)
    return valid.select(
        "ngram",
        F.col("match_count").alias("cnt"),
        F.pmod(F.col("record_id"), F.lit(2)).cast("int").alias("half"),
        snapshots.utc_day(F.col("loaded_at")).alias("day"),
    )
