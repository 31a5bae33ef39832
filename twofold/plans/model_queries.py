"""Named model queries over a folder of tables, each ``f(spark, root) -> DataFrame``.

Each query has, beside it, DuckDB SQL that states the same result over the
same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators import compat, counts, estimate
from twofold.operators import context as ctx_ops
from twofold.operators import split as split_ops
from twofold.operators.cross_validation import cross_validate
from twofold.operators.typing_savings import typing_savings as measure_typing
from twofold.plans import tables
from twofold.plans.model import HELD_OUT, POOLED, build_stages, keep, stages_from_halves
from twofold.session import scratch_path
from twofold.sources.documents import extract_ngrams
from twofold.sources.lines import marked_line_split, parse_ngram_records
from twofold.sources.records import valid_records

# Shared SQL steps from counted records to scores, as DuckDB CTEs.
VALID_RECORDS_SQL = r"""
valid AS (
  SELECT record_id, ngram, match_count AS cnt, CAST(((record_id % 2) + 2) % 2 AS INTEGER) AS half
  FROM ngram_records
  WHERE ngram IS NOT NULL AND match_count IS NOT NULL AND match_count >= 0
)"""

TRIGRAM_RECORDS_SQL = r"""
toks AS (
  SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r]+') AS t FROM documents WHERE text IS NOT NULL
),
valid AS (
  SELECT doc_id, CAST(i - 1 AS BIGINT) AS position, array_to_string(list_slice(t, i, i + 2), ' ') AS ngram,
         CAST(1 AS BIGINT) AS cnt, CAST(((doc_id % 2) + 2) % 2 AS INTEGER) AS half
  FROM (SELECT doc_id, t, unnest(range(1, len(t) - 1)) AS i FROM toks WHERE len(t) >= 3)
)"""

PARSED_LINES_SQL = r"""
fields AS (
  SELECT line_id, shard, line_no, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM record_lines
),
classified AS (
  SELECT *, CASE WHEN len(f) < 3 THEN 'too_few_fields'
                 WHEN NOT regexp_full_match(f[3], '[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'bad_count'
            END AS reason
  FROM fields
),
parsed AS (
  SELECT line_id, shard, line_no, f[1] AS ngram, CAST(f[3] AS BIGINT) AS cnt FROM classified WHERE reason IS NULL
),
valid AS (
  SELECT line_id, ngram, cnt, CAST(((line_no % 2) + 2) % 2 AS INTEGER) AS half FROM parsed
)"""

SCORING_SQL = r"""
halves AS (
  SELECT ngram,
         CAST(COALESCE(SUM(CASE WHEN half = 0 THEN cnt END), 0) AS BIGINT) AS c0,
         CAST(COALESCE(SUM(CASE WHEN half = 1 THEN cnt END), 0) AS BIGINT) AS c1
  FROM valid GROUP BY ngram
),
total AS (SELECT CAST(COALESCE(SUM(c0 + c1), 0) AS BIGINT) AS n_total FROM halves),
unpivoted AS (
  SELECT ngram, 0 AS half, c0 AS r, c1 AS other FROM halves WHERE c0 <> 0
  UNION ALL
  SELECT ngram, 1 AS half, c1 AS r, c0 AS other FROM halves WHERE c1 <> 0
),
stats AS (
  SELECT CAST(half AS INTEGER) AS half, r, CAST(SUM(other) AS BIGINT) AS t_r, CAST(COUNT(*) AS BIGINT) AS n_r
  FROM unpivoted GROUP BY half, r
),
pooled AS (SELECT r, CAST(SUM(t_r) AS BIGINT) AS t_r, CAST(SUM(n_r) AS BIGINT) AS n_r FROM stats GROUP BY r),
probs AS (
  SELECT r, CASE WHEN n_r = 0 OR n_total = 0 THEN 0.0
                 ELSE (CAST(t_r AS DOUBLE) / CAST(n_r AS DOUBLE)) / CAST(n_total AS DOUBLE) END AS p
  FROM pooled, total
),
held_out AS (
  SELECT half, r, CASE WHEN n_r = 0 OR n_total = 0 THEN 0.0
                 ELSE (CAST(t_r AS DOUBLE) / CAST(n_r AS DOUBLE)) / CAST(n_total AS DOUBLE) END AS p
  FROM stats, total
),
freq AS (SELECT ngram, c0 + c1 AS r FROM halves),
scored AS (SELECT f.ngram, f.r, COALESCE(p.p, 0.0) AS p FROM freq f LEFT JOIN probs p ON p.r = f.r),
ctx AS (
  SELECT ngram, string_split(rtrim(ngram, ' '), ' ') AS parts FROM halves
),
model AS (
  SELECT s.ngram, c.parts[1] AS w1, c.parts[2] AS w2, s.p
  FROM scored s JOIN ctx c ON c.ngram = s.ngram WHERE len(c.parts) >= 2
)"""

RECORD_CHAIN_SQL = "WITH " + VALID_RECORDS_SQL + "," + SCORING_SQL
DOCUMENT_CHAIN_SQL = "WITH " + TRIGRAM_RECORDS_SQL + "," + SCORING_SQL
LINE_CHAIN_SQL = "WITH " + PARSED_LINES_SQL + "," + SCORING_SQL

MODEL_ORDER_SQL = "\nSELECT ngram, w1, w2, p FROM model ORDER BY w1, w2, p DESC, ngram"

BUILD_MODEL_SQL = RECORD_CHAIN_SQL + MODEL_ORDER_SQL
BUILD_MODEL_FROM_DOCUMENTS_SQL = DOCUMENT_CHAIN_SQL + MODEL_ORDER_SQL
BUILD_MODEL_FROM_LINES_SQL = LINE_CHAIN_SQL + MODEL_ORDER_SQL

HELD_OUT_MODEL_SQL = (
    RECORD_CHAIN_SQL
    + r""",
held_scored AS (
  SELECT f.ngram, COALESCE(h.p, 0.0) AS p FROM freq f LEFT JOIN held_out h ON h.r = f.r AND h.half = 0
)
SELECT s.ngram, c.parts[1] AS w1, c.parts[2] AS w2, s.p
FROM held_scored s JOIN ctx c ON c.ngram = s.ngram WHERE len(c.parts) >= 2
ORDER BY w1, w2, p DESC, ngram"""
)

SPLIT_HALVES_BY_ID_SQL = "WITH " + VALID_RECORDS_SQL + "\nSELECT record_id, ngram, cnt, half FROM valid"
SPLIT_HALVES_POSITIONAL_SQL = "WITH " + PARSED_LINES_SQL + "\nSELECT line_id, ngram, cnt, half FROM valid"
HALF_COUNTS_SQL = RECORD_CHAIN_SQL + "\nSELECT ngram, c0, c1 FROM halves"
CORPUS_TOTAL_SQL = RECORD_CHAIN_SQL + "\nSELECT n_total FROM total"
UNPIVOT_HALVES_SQL = RECORD_CHAIN_SQL + "\nSELECT ngram, CAST(half AS INTEGER) AS half, r, other FROM unpivoted"
TOTAL_FREQUENCY_SQL = RECORD_CHAIN_SQL + "\nSELECT ngram, r FROM freq"
CLASS_STATS_SQL = RECORD_CHAIN_SQL + "\nSELECT half, r, t_r, n_r FROM stats"
POOL_CLASS_STATS_SQL = RECORD_CHAIN_SQL + "\nSELECT r, t_r, n_r FROM pooled"
DELETED_ESTIMATE_SQL = RECORD_CHAIN_SQL + "\nSELECT r, p FROM probs"
HELD_OUT_ESTIMATE_SQL = RECORD_CHAIN_SQL + "\nSELECT half, r, p FROM held_out"
ATTACH_PROBABILITY_SQL = RECORD_CHAIN_SQL + "\nSELECT ngram, r, p FROM scored"
EXTRACT_CONTEXT_SQL = (
    RECORD_CHAIN_SQL + "\nSELECT ngram, parts[1] AS w1, parts[2] AS w2 FROM ctx WHERE len(parts) >= 2"
)
ORDER_MODEL_SQL = (
    RECORD_CHAIN_SQL
    + "\nSELECT ngram, w1, w2, p, CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC, ngram) AS BIGINT) AS rank"
    + "\nFROM model ORDER BY w1, w2, p DESC, ngram"
)
FREQUENCY_OF_FREQUENCIES_SQL = (
    RECORD_CHAIN_SQL
    + "\nSELECT r, CAST(COUNT(*) AS BIGINT) AS n_r, CAST(r * COUNT(*) AS BIGINT) AS mass FROM freq WHERE r > 0 GROUP BY r"
)
# The scores of every fold's models, each built without the fold.
FOLD_SCORES_SQL = (
    "WITH "
    + TRIGRAM_RECORDS_SQL
    + r""",
folds AS (SELECT CAST(unnest(range(5)) AS INTEGER) AS fold),
folded AS (SELECT ngram, half, (((doc_id >> 1) % 5) + 5) % 5 AS fold FROM valid),
halves AS (
  SELECT f.fold, v.ngram, COUNT(*) FILTER (WHERE half = 0) AS c0, COUNT(*) FILTER (WHERE half = 1) AS c1
  FROM folds f JOIN folded v ON v.fold <> f.fold GROUP BY f.fold, v.ngram
),
sides AS (
  SELECT fold, 0 AS half, c0 AS r, c1 AS other FROM halves WHERE c0 > 0
  UNION ALL SELECT fold, 1, c1, c0 FROM halves WHERE c1 > 0
),
totals AS (SELECT fold, CAST(SUM(r) AS DOUBLE) AS n FROM sides GROUP BY fold),
classes AS (
  SELECT 'pooled' AS estimator, fold, r, SUM(other) / COUNT(*) AS mean FROM sides GROUP BY fold, r
  UNION ALL SELECT 'half' || half, fold, r, SUM(other) / COUNT(*) FROM sides GROUP BY half, fold, r
),
estimators AS (SELECT unnest(['pooled', 'half0', 'half1']) AS estimator),
scored AS (
  SELECT e.estimator, h.fold, h.ngram, COALESCE(c.mean / t.n, 0.0) AS p
  FROM halves h CROSS JOIN estimators e JOIN totals t ON t.fold = h.fold
  LEFT JOIN classes c ON c.estimator = e.estimator AND c.fold = h.fold AND c.r = h.c0 + h.c1
)"""
)
CROSS_VALIDATE_SQL = (
    FOLD_SCORES_SQL
    + r""",
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY estimator, fold, string_split(ngram, ' ')[1], string_split(ngram, ' ')[2] ORDER BY p DESC, ngram) AS rank
  FROM scored
)
SELECT f.fold, e.estimator, COUNT(v.ngram) AS test_trigrams, COUNT(*) FILTER (WHERE p > 0) AS covered,
       COALESCE(SUM(ln(p)) FILTER (WHERE p > 0), 0.0) AS log_likelihood, COUNT(*) FILTER (WHERE rank = 1) AS top_hits
FROM folds f CROSS JOIN estimators e LEFT JOIN folded v ON v.fold = f.fold
LEFT JOIN ranked m ON m.estimator = e.estimator AND m.fold = f.fold AND m.ngram = v.ngram
GROUP BY f.fold, e.estimator"""
)
TYPING_SAVINGS_SQL = (
    FOLD_SCORES_SQL
    + r""",
begun AS (
  SELECT fold, ngram, p, w, unnest(range(length(w[3]) + 1)) AS typed
  FROM (SELECT *, string_split(ngram, ' ') AS w FROM scored WHERE estimator = 'pooled')
),
listed AS (
  SELECT *, row_number() OVER (PARTITION BY fold, w[1], w[2], left(w[3], typed), typed ORDER BY p DESC, ngram) AS place FROM begun
),
seen AS (SELECT fold, ngram, MIN(typed) AS typed FROM listed WHERE place <= 3 GROUP BY fold, ngram),
written AS (
  SELECT lang, ngram, (((doc_id >> 1) % 5) + 5) % 5 AS fold, length(string_split(ngram, ' ')[3]) AS size
  FROM valid JOIN documents USING (doc_id)
)
SELECT lang, COUNT(*) AS words, CAST(SUM(size) AS BIGINT) AS characters, CAST(SUM(COALESCE(typed, size)) AS BIGINT) AS typed,
       COUNT(*) FILTER (WHERE typed = 0) AS offered
FROM written LEFT JOIN seen USING (fold, ngram) GROUP BY lang"""
)
EXTRACT_TRIGRAMS_SQL = "WITH " + TRIGRAM_RECORDS_SQL + "\nSELECT doc_id, position, ngram, cnt, half FROM valid"
ESTIMATOR_COMPARISON_SQL = (
    RECORD_CHAIN_SQL
    + r"""
SELECT p.r, p.p AS p_pooled,
       (SELECT h.p FROM held_out h WHERE h.r = p.r AND h.half = 0) AS p_half0,
       (SELECT h.p FROM held_out h WHERE h.r = p.r AND h.half = 1) AS p_half1
FROM probs p"""
)


def _split_records(spark: SparkSession, root: str) -> DataFrame:
    return split_ops.split_halves_by_id(valid_records(tables.records(spark, root)))


def _halves(spark: SparkSession, root: str) -> DataFrame:
    return counts.half_counts(_split_records(spark, root))


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return counts.class_stats(counts.unpivot_halves(_halves(spark, root)))


def split_halves_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Valid records with ``half = record_id mod 2``."""
    return _split_records(spark, root)


def split_halves_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Valid raw lines with ``half = line_no mod 2``."""
    return split_ops.split_halves_positional(parse_ngram_records(tables.lines(spark, root)))


def half_counts(spark: SparkSession, root: str) -> DataFrame:
    return _halves(spark, root)


def corpus_total(spark: SparkSession, root: str) -> DataFrame:
    return counts.corpus_total(_halves(spark, root))


def unpivot_halves(spark: SparkSession, root: str) -> DataFrame:
    return counts.unpivot_halves(_halves(spark, root))


def total_frequency(spark: SparkSession, root: str) -> DataFrame:
    return counts.total_frequency(_halves(spark, root))


def class_stats(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root)


def pool_class_stats(spark: SparkSession, root: str) -> DataFrame:
    return counts.pool_class_stats(_stats(spark, root))


def deleted_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Pooled class probabilities; N comes from the class table as a scalar subquery."""
    stats = _stats(spark, root)
    return estimate.deleted_estimate(counts.pool_class_stats(stats), counts.corpus_total_from_classes(stats))


def held_out_estimate(spark: SparkSession, root: str) -> DataFrame:
    stats = _stats(spark, root)
    return estimate.held_out_estimate(stats, counts.corpus_total_from_classes(stats))


def estimator_comparison(spark: SparkSession, root: str) -> DataFrame:
    stages = build_stages(_split_records(spark, root))
    held = estimate.held_out_estimate(stages.stats, stages.n_total)
    return estimate.estimator_comparison(stages.probs, held)


def attach_probability(spark: SparkSession, root: str) -> DataFrame:
    return build_stages(_split_records(spark, root)).scored.select("ngram", "r", "p")


def extract_context(spark: SparkSession, root: str) -> DataFrame:
    """Contexts of the distinct n-grams of valid records."""
    distinct = valid_records(tables.records(spark, root)).select("ngram").distinct()
    return ctx_ops.extract_context(distinct).select("ngram", "w1", "w2")


def order_model(spark: SparkSession, root: str) -> DataFrame:
    return build_stages(_split_records(spark, root)).ranked()


def frequency_of_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return counts.frequency_of_frequencies(counts.total_frequency(_halves(spark, root)))


def build_model(spark: SparkSession, root: str) -> DataFrame:
    """Counted records in, ordered prediction table out (drop mode)."""
    return build_stages(_split_records(spark, root), POOLED).model()


def build_model_held_out(spark: SparkSession, root: str, half: int = 0) -> DataFrame:
    """The model scored by one half's held-out estimate instead of the pooled one."""
    return build_stages(_split_records(spark, root), HELD_OUT, half).model()


def extract_trigrams(spark: SparkSession, root: str) -> DataFrame:
    return extract_ngrams(tables.documents(spark, root), 3)


def build_model_from_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word trigrams of the documents in, ordered prediction table out."""
    return build_stages(extract_ngrams(tables.documents(spark, root), 3)).model()


def cross_validate_estimators(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold cross-validation of the pooled and both held-out estimators on the documents' trigrams."""
    return cross_validate(extract_ngrams(tables.documents(spark, root), 3))


def typing_savings(spark: SparkSession, root: str) -> DataFrame:
    """Per language, the characters that a writer still types when three suggestions are shown, on text the model hasn't seen."""
    return measure_typing(extract_ngrams(tables.documents(spark, root, "lang"), 3, carry=("lang",)))


def build_model_from_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw counted lines in (drop mode, split by line position), ordered model out."""
    halves = counts.half_counts_of_marked(marked_line_split(tables.lines(spark, root)))
    return stages_from_halves(halves).model()



def legacy_compatible_model(spark: SparkSession, root: str, last_half: int = 1) -> DataFrame:
    """The legacy job's output from raw counted lines, quirks included, also written as its text files.

    ``(position, ngram, p)``, all as text but the position.  See :mod:`twofold.operators.compat`.
    """
    rows = legacy_output(tables.lines(spark, root), last_half)
    compat.write_output(rows, scratch_path(spark, "legacy-output"))
    return rows


def legacy_output(lines: DataFrame, last_half: int = 1) -> DataFrame:
    """The rows of :func:`legacy_compatible_model` for raw lines ``(line_no, line)``."""
    halves = keep(compat.wrapped_half_counts(compat.counts_by_half(lines)))
    n_total = halves.agg(F.coalesce(F.sum("n_part"), F.lit(0).cast("bigint"))).scalar()
    probs = compat.last_half_probs(compat.wrapped_class_stats(halves), n_total, last_half)
    return compat.output_rows(compat.join_by_boxed_key(halves, probs))
