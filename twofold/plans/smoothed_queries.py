"""Named queries for models whose scores add up, each ``f(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.operators.phrases import complete_phrases as complete
from twofold.plans import smoothed_jobs, tables
from twofold.session import scratch_path

_VALID = "ngram IS NOT NULL AND match_count >= 0"

GOOD_TURING_MODEL_SQL = f"""
WITH counts AS (SELECT ngram, SUM(match_count)::BIGINT AS r FROM ngram_records WHERE {_VALID} GROUP BY ngram HAVING SUM(match_count) > 0),
classes AS (SELECT r, COUNT(*)::DOUBLE AS n FROM counts GROUP BY r),
near AS (
  SELECT r, n, COALESCE(lag(r) OVER w, 0) AS q, lead(r) OVER w AS t, CASE WHEN lead(r) OVER w = r + 1 THEN lead(n) OVER w ELSE 0 END AS m
  FROM classes WINDOW w AS (ORDER BY r)
),
slope AS (SELECT COALESCE(CASE WHEN COUNT(*) > 1 THEN regr_slope(ln(2 * n / (COALESCE(t, 2 * r - q) - q)), ln(r)) END, -1) AS b FROM near),
both_ AS (
  SELECT r, n, m, (r + 1) * m / n AS x, r * pow(1 + 1.0::DOUBLE / r, b + 1) AS y, (r + 1) / n * sqrt(m * (1 + m / n)) AS s FROM near, slope
),
first_ AS (SELECT min(r) AS r0 FROM both_ WHERE m = 0 OR abs(x - y) <= 1.65 * s),
stars AS (SELECT r, n, CASE WHEN r < r0 THEN x ELSE y END AS star FROM both_, first_),
sums AS (SELECT COALESCE(SUM(n) FILTER (WHERE r = 1), 0) / SUM(r * n) AS p0, SUM(n * star) AS mass FROM stars),
parts AS (SELECT ngram, r, string_split(rtrim(ngram, ' '), ' ') AS w FROM counts)
SELECT ngram, w[1] AS w1, w[2] AS w2, (1 - p0) * star / mass AS p FROM parts JOIN stars USING (r), sums WHERE len(w) > 1"""

KNESER_NEY_MODEL_SQL = f"""
WITH parts AS (SELECT string_split(rtrim(ngram, ' '), ' ') AS w, match_count FROM ngram_records WHERE {_VALID}),
tri AS (SELECT w[1] AS w1, w[2] AS w2, w[3] AS w3, SUM(match_count)::DOUBLE AS c FROM parts WHERE len(w) = 3 GROUP BY ALL HAVING SUM(match_count) > 0),
pair AS (SELECT w2, w3, COUNT(*)::DOUBLE AS n FROM tri GROUP BY ALL),
d3 AS (SELECT CASE WHEN n1 = 0 THEN 0 ELSE n1 / (n1 + 2 * n2) END AS d3 FROM (SELECT COUNT(*) FILTER (WHERE c = 1)::DOUBLE AS n1, COUNT(*) FILTER (WHERE c = 2) AS n2 FROM tri)),
d2 AS (SELECT CASE WHEN n1 = 0 THEN 0 ELSE n1 / (n1 + 2 * n2) END AS d2 FROM (SELECT COUNT(*) FILTER (WHERE n = 1)::DOUBLE AS n1, COUNT(*) FILTER (WHERE n = 2) AS n2 FROM pair)),
one AS (SELECT w3, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM pair) AS p1 FROM pair GROUP BY w3),
mid AS (SELECT w2, COUNT(*) AS k, SUM(n) AS total FROM pair GROUP BY w2),
two AS (SELECT w2, w3, (greatest(n - d2, 0) + d2 * k * p1) / total AS p2 FROM pair JOIN one USING (w3) JOIN mid USING (w2), d2),
ctx AS (SELECT w1, w2, COUNT(*) AS k, SUM(c) AS total FROM tri GROUP BY ALL)
SELECT w1, w2, w3, (greatest(c - d3, 0) + d3 * k * p2) / total AS p FROM tri JOIN two USING (w2, w3) JOIN ctx USING (w1, w2), d3"""

# The phrase itself is left out: of several equally good ones, any is right.
COMPLETE_PHRASES_SQL = f"""
WITH kn AS ({KNESER_NEY_MODEL_SQL}),
one_ AS (SELECT w1, w2, max(p) AS p FROM kn GROUP BY ALL),
two_ AS (SELECT k.w1, k.w2, max(k.p * f.p) AS p FROM kn k JOIN one_ f ON f.w1 = k.w2 AND f.w2 = k.w3 GROUP BY ALL),
three_ AS (SELECT k.w1, k.w2, max(k.p * f.p) AS p FROM kn k JOIN two_ f ON f.w1 = k.w2 AND f.w2 = k.w3 GROUP BY ALL)
SELECT request_id, CASE WHEN c.p > 0 THEN 3 WHEN b.p > 0 THEN 2 WHEN a.p > 0 THEN 1 ELSE 0 END AS words, COALESCE(c.p, b.p, a.p) AS p
FROM context_requests q LEFT JOIN one_ a USING (w1, w2) LEFT JOIN two_ b USING (w1, w2) LEFT JOIN three_ c USING (w1, w2)"""


def good_turing_model(spark: SparkSession, root: str) -> DataFrame:
    """The stored model in which every n-gram that occurs has a positive score."""
    return smoothed_jobs.good_turing_job(tables.records(spark, root), scratch_path(spark, "good-turing"))


def kneser_ney_model(spark: SparkSession, root: str) -> DataFrame:
    """The stored next-word model whose scores sum to 1 in every context."""
    return smoothed_jobs.kneser_ney_job(tables.records(spark, root), scratch_path(spark, "kneser-ney"))


def complete_phrases(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The most probable next words of each request, up to ``n`` of them, as one phrase."""
    return complete(tables.requests(spark, root), kneser_ney_model(spark, root), n)
