"""Named validation and data-quality queries, each ``f(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.operators import counts, quality, trends
from twofold.operators.split import split_halves_by_id
from twofold.plans import table_jobs, tables
from twofold.plans.model_queries import PARSED_LINES_SQL, RECORD_CHAIN_SQL
from twofold.session import scratch_path
from twofold.sources import lines as line_src
from twofold.sources import records as record_src

REASON_SQL = r"""
CASE WHEN ngram IS NULL THEN 'null_ngram'
     WHEN match_count IS NULL THEN 'null_count'
     WHEN match_count < 0 THEN 'negative_count' END"""

VALIDATE_RECORDS_SQL = f"SELECT record_id, reason FROM (SELECT record_id, {REASON_SQL} AS reason FROM ngram_records) WHERE reason IS NOT NULL"

RECORD_QUALITY_REPORT_SQL = rf"""
WITH tagged AS (SELECT *, {REASON_SQL} AS reason FROM ngram_records)
SELECT shard,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT(DISTINCT record_id) AS BIGINT) AS repeated,
       CAST(COUNT(*) FILTER (WHERE reason = 'null_ngram') AS BIGINT) AS null_ngram,
       CAST(COUNT(*) FILTER (WHERE reason = 'null_count') AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE reason = 'negative_count') AS BIGINT) AS negative_count,
       CAST(COUNT(*) FILTER (WHERE match_count = 0) AS BIGINT) AS zero_count,
       CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid,
       CAST(COALESCE(SUM(match_count) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS count_sum
FROM tagged GROUP BY shard"""

DUPLICATE_RECORDS_SQL = (
    "SELECT record_id, CAST(COUNT(*) AS BIGINT) AS copies FROM ngram_records GROUP BY record_id HAVING COUNT(*) > 1"
)

DEDUPE_RECORDS_SQL = "SELECT DISTINCT * FROM ngram_records"

SHARD_COMPLETENESS_SQL = r"""
SELECT shard, CAST(COUNT(DISTINCT line_no) AS BIGINT) AS positions, max(line_no) AS max_line_no,
       CAST(max(line_no) + 1 - COUNT(DISTINCT line_no) AS BIGINT) AS missing,
       CAST(COUNT(*) - COUNT(DISTINCT record_id) AS BIGINT) AS repeated
FROM ngram_records GROUP BY shard"""

VALID_ROWS_SQL = "SELECT * FROM ngram_records WHERE ngram IS NOT NULL AND match_count IS NOT NULL AND match_count >= 0"

NGRAM_LENGTH_HISTOGRAM_SQL = rf"""
WITH v AS ({VALID_ROWS_SQL}),
per AS (SELECT ngram, SUM(match_count) AS occ FROM v GROUP BY ngram),
w AS (SELECT CASE WHEN rtrim(ngram, ' ') = '' THEN 0 ELSE len(string_split(rtrim(ngram, ' '), ' ')) END AS words, occ FROM per)
SELECT CAST(words AS INTEGER) AS words, CAST(COUNT(*) AS BIGINT) AS ngrams, CAST(SUM(occ) AS BIGINT) AS occurrences
FROM w GROUP BY words"""

TEXT_UNSAFE_NGRAMS_SQL = (
    RECORD_CHAIN_SQL
    + r"""
SELECT ngram, contains(ngram, chr(9)) AS has_tab, (contains(ngram, chr(10)) OR contains(ngram, chr(13))) AS has_newline,
       c0 + c1 AS r
FROM halves WHERE contains(ngram, chr(9)) OR contains(ngram, chr(10)) OR contains(ngram, chr(13))"""
)

YEARLY_TOTALS_SQL = rf"""
SELECT year, CAST(SUM(match_count) AS BIGINT) AS match_total, CAST(SUM(volume_count) AS BIGINT) AS volume_total,
       CAST(COUNT(*) AS BIGINT) AS records
FROM ({VALID_ROWS_SQL}) GROUP BY year"""

NGRAM_YEAR_COUNTS_SQL = rf"""
SELECT ngram, year, CAST(SUM(match_count) AS BIGINT) AS match_total, CAST(COUNT(*) AS BIGINT) AS records
FROM ({VALID_ROWS_SQL}) GROUP BY ngram, year"""

NGRAM_YEAR_TRENDS_SQL = f"""
WITH c AS ({NGRAM_YEAR_COUNTS_SQL}), dated AS (SELECT * FROM c WHERE year IS NOT NULL),
years AS (SELECT year, SUM(match_total) AS total FROM dated GROUP BY year),
moving AS (
  SELECT a.ngram, a.year, CAST(SUM(b.match_total) AS BIGINT) AS occurrences
  FROM dated a JOIN dated b ON b.ngram = a.ngram AND b.year BETWEEN a.year - 3 AND a.year + 3 GROUP BY ALL
)
SELECT m.ngram, m.year, m.occurrences, CAST(SUM(y.total) AS BIGINT) AS corpus,
       CASE WHEN SUM(y.total) > 0 THEN m.occurrences / CAST(SUM(y.total) AS DOUBLE) END AS share
FROM moving m JOIN years y ON y.year BETWEEN m.year - 3 AND m.year + 3 GROUP BY m.ngram, m.year, m.occurrences"""

CORPUS_CUBE_SQL = f"""
SELECT grouping(year) = 0 AS by_year, grouping(shard) = 0 AS by_shard, grouping(words) = 0 AS by_words, year, shard, words,
       COUNT(*) AS records, CAST(COALESCE(SUM(match_count), 0) AS BIGINT) AS occurrences, COUNT(DISTINCT ngram) AS ngrams
FROM (SELECT *, CAST(CASE WHEN rtrim(ngram, ' ') = '' THEN 0 ELSE len(string_split(rtrim(ngram, ' '), ' ')) END AS INTEGER) AS words
      FROM ngram_records WHERE ngram IS NOT NULL AND match_count >= 0)
GROUP BY CUBE (year, shard, words)"""

READ_RECORD_VALUES_SQL = "SELECT line_id, line FROM record_lines"

PARSE_NGRAM_RECORDS_SQL = "WITH " + PARSED_LINES_SQL + "\nSELECT line_id, shard, line_no, ngram, cnt FROM parsed"

QUARANTINE_BAD_LINES_SQL = (
    "WITH " + PARSED_LINES_SQL + "\nSELECT line_id, shard, line_no, line, reason FROM classified WHERE reason IS NOT NULL"
)

def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Invalid records with the first reason each fails (drop mode: listed, not raised)."""
    return record_src.validate_records(tables.records(spark, root))


def record_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_quality_report(tables.records(spark, root))


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_records(tables.records(spark, root))


def dedupe_records(spark: SparkSession, root: str) -> DataFrame:
    """One copy of every stored record, written to a new table and read back."""
    return table_jobs.dedupe_records_job(tables.records(spark, root), scratch_path(spark, "deduped-records"))


def shard_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.shard_completeness(tables.records(spark, root))


def ngram_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    return quality.ngram_length_histogram(record_src.valid_records(tables.records(spark, root)))


def text_unsafe_ngrams(spark: SparkSession, root: str) -> DataFrame:
    split = split_halves_by_id(record_src.valid_records(tables.records(spark, root)))
    return quality.text_unsafe_ngrams(counts.half_counts(split))


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    return quality.yearly_totals(record_src.valid_records(tables.records(spark, root)))


def ngram_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.ngram_year_counts(record_src.valid_records(tables.records(spark, root)))


def read_record_values(spark: SparkSession, root: str) -> DataFrame:
    return line_src.read_record_values(tables.lines(spark, root))


def parse_ngram_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed records from raw lines in drop mode; the bad lines go to a quarantine table."""
    base = scratch_path(spark, "parsed-lines")
    return table_jobs.parse_lines_job(tables.lines(spark, root), f"{base}/records", f"{base}/quarantine", line_src.DROP)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Unparsable raw lines with their reason, stored as a table of their own and read back."""
    return table_jobs.quarantine_lines_job(tables.lines(spark, root), scratch_path(spark, "quarantine"))


def ngram_year_trends(spark: SparkSession, root: str, span: int = 3) -> DataFrame:
    """Each n-gram's share of the corpus in the years around each year it occurs in."""
    return trends.year_trends(ngram_year_counts(spark, root), span)


def corpus_cube(spark: SparkSession, root: str) -> DataFrame:
    """Corpus totals by year, shard and n-gram length, and by every subset of these."""
    return trends.corpus_cube(record_src.valid_records(tables.records(spark, root)))
