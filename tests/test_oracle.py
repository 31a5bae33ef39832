"""Every named query against DuckDB SQL that states the same result.

Each query runs over the small generated tables and over the table copy
with nulls, repeated rows and repeated keys; rows are compared as sets,
with doubles compared to 11 significant digits.
"""

import pytest

from tests.conftest import _norm, assert_same_rows, sf_dir, sql_rows
from twofold.operators import trends
from twofold.plans import context_queries as cq
from twofold.plans import model_queries as mq
from twofold.plans import quality_queries as qq
from twofold.plans import run_queries as rq
from twofold.plans import stage_queries as sq
from twofold.sources.records import RECORD_SCHEMA

CASES = {
    "run_stage_status": (rq.run_stage_status, rq.RUN_STAGE_STATUS_SQL),
    "model_text_scan": (rq.model_text_scan, rq.MODEL_TEXT_SCAN_SQL),
    "model_text_report": (rq.model_text_report, rq.MODEL_TEXT_REPORT_SQL),
    "merge_runs_into_model": (rq.merge_runs_into_model, rq.MERGE_RUNS_SQL),
    "build_model": (mq.build_model, mq.BUILD_MODEL_SQL),
    "build_model_from_documents": (mq.build_model_from_documents, mq.BUILD_MODEL_FROM_DOCUMENTS_SQL),
    "build_model_from_lines": (mq.build_model_from_lines, mq.BUILD_MODEL_FROM_LINES_SQL),
    "cross_validate_estimators": (mq.cross_validate_estimators, mq.CROSS_VALIDATE_SQL),
    "typing_savings": (mq.typing_savings, mq.TYPING_SAVINGS_SQL),
    "build_model_held_out": (mq.build_model_held_out, mq.HELD_OUT_MODEL_SQL),
    "split_halves_by_id": (mq.split_halves_by_id, mq.SPLIT_HALVES_BY_ID_SQL),
    "split_halves_positional": (mq.split_halves_by_position, mq.SPLIT_HALVES_POSITIONAL_SQL),
    "half_counts": (mq.half_counts, mq.HALF_COUNTS_SQL),
    "corpus_total": (mq.corpus_total, mq.CORPUS_TOTAL_SQL),
    "unpivot_halves": (mq.unpivot_halves, mq.UNPIVOT_HALVES_SQL),
    "total_frequency": (mq.total_frequency, mq.TOTAL_FREQUENCY_SQL),
    "class_stats": (mq.class_stats, mq.CLASS_STATS_SQL),
    "pool_class_stats": (mq.pool_class_stats, mq.POOL_CLASS_STATS_SQL),
    "deleted_estimate": (mq.deleted_estimate, mq.DELETED_ESTIMATE_SQL),
    "held_out_estimate": (mq.held_out_estimate, mq.HELD_OUT_ESTIMATE_SQL),
    "attach_probability": (mq.attach_probability, mq.ATTACH_PROBABILITY_SQL),
    "extract_context": (mq.extract_context, mq.EXTRACT_CONTEXT_SQL),
    "order_model": (mq.order_model, mq.ORDER_MODEL_SQL),
    "frequency_of_frequencies": (mq.frequency_of_frequencies, mq.FREQUENCY_OF_FREQUENCIES_SQL),
    "extract_trigrams": (mq.extract_trigrams, mq.EXTRACT_TRIGRAMS_SQL),
    "estimator_comparison": (mq.estimator_comparison, mq.ESTIMATOR_COMPARISON_SQL),
    "validate_records": (qq.validate_records, qq.VALIDATE_RECORDS_SQL),
    "record_quality_report": (qq.record_quality_report, qq.RECORD_QUALITY_REPORT_SQL),
    "duplicate_records": (qq.duplicate_records, qq.DUPLICATE_RECORDS_SQL),
    "dedupe_records": (qq.dedupe_records, qq.DEDUPE_RECORDS_SQL),
    "shard_completeness": (qq.shard_completeness, qq.SHARD_COMPLETENESS_SQL),
    "ngram_length_histogram": (qq.ngram_length_histogram, qq.NGRAM_LENGTH_HISTOGRAM_SQL),
    "text_unsafe_ngrams": (qq.text_unsafe_ngrams, qq.TEXT_UNSAFE_NGRAMS_SQL),
    "yearly_totals": (qq.yearly_totals, qq.YEARLY_TOTALS_SQL),
    "ngram_year_counts": (qq.ngram_year_counts, qq.NGRAM_YEAR_COUNTS_SQL),
    "ngram_year_trends": (qq.ngram_year_trends, qq.NGRAM_YEAR_TRENDS_SQL),
    "corpus_cube": (qq.corpus_cube, qq.CORPUS_CUBE_SQL),
    "read_record_values": (qq.read_record_values, qq.READ_RECORD_VALUES_SQL),
    "parse_ngram_records": (qq.parse_ngram_records, qq.PARSE_NGRAM_RECORDS_SQL),
    "quarantine_bad_lines": (qq.quarantine_bad_lines, qq.QUARANTINE_BAD_LINES_SQL),
    "scan_stage_half_counts": (sq.scan_stage_half_counts, sq.SCAN_HALF_COUNTS_SQL),
    "scan_stage_class_stats": (sq.scan_stage_class_stats, sq.SCAN_CLASS_STATS_SQL),
    "scan_stage_class_probs": (sq.scan_stage_class_probs, sq.SCAN_CLASS_PROBS_SQL),
    "scan_stage_scored": (sq.scan_stage_scored, sq.SCAN_SCORED_SQL),
    "validate_stage_lines": (sq.validate_stage_lines, sq.VALIDATE_STAGE_LINES_SQL),
    "count_halves_job": (sq.count_halves_job, sq.COUNT_HALVES_JOB_SQL),
    "estimate_classes_job": (sq.estimate_classes_job, sq.ESTIMATE_CLASSES_JOB_SQL),
    "score_and_order_job": (sq.score_and_order_job, sq.SCORE_AND_ORDER_JOB_SQL),
    "incremental_half_counts_merge": (sq.incremental_half_counts_merge, sq.INCREMENTAL_HALF_COUNTS_MERGE_SQL),
    "write_stage_round_trip": (sq.write_stage_round_trip, sq.WRITE_STAGE_ROUND_TRIP_SQL),
    "model_diff_runs": (sq.model_diff_runs, sq.MODEL_DIFF_RUNS_SQL),
    "top_k_continuations": (cq.top_k_continuations, cq.TOP_K_CONTINUATIONS_SQL),
    "answer_context_requests": (cq.answer_context_requests, cq.ANSWER_CONTEXT_REQUESTS_SQL),
    "context_summary": (cq.context_summary, cq.CONTEXT_SUMMARY_SQL),
    "normalized_next_word": (cq.normalized_next_word, cq.NORMALIZED_NEXT_WORD_SQL),
    "context_entropy": (cq.context_entropy, cq.CONTEXT_ENTROPY_SQL),
    "hot_contexts": (cq.hot_contexts, cq.HOT_CONTEXTS_SQL),
    "model_summary": (cq.model_summary, cq.MODEL_SUMMARY_SQL),
    "unclassed_ngrams": (cq.unclassed_ngrams, cq.UNCLASSED_NGRAMS_SQL),
    "frequent_ngrams_top": (cq.frequent_ngrams_top, cq.FREQUENT_NGRAMS_TOP_SQL),
    "half_balance_check": (cq.half_balance_check, cq.HALF_BALANCE_CHECK_SQL),
    "model_for_year_range": (cq.model_for_year_range, cq.MODEL_FOR_YEAR_RANGE_SQL),
    "held_out_evaluation": (cq.held_out_evaluation, cq.HELD_OUT_EVALUATION_SQL),
    "daily_model_snapshots": (cq.daily_model_snapshots, cq.DAILY_MODEL_SNAPSHOTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    query, sql = CASES[name]
    root = sf_dir(folder)
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_daily_snapshot_is_the_whole_model(spark, folder):
    root = sf_dir(folder)
    last = cq.daily_model_snapshots(spark, root).orderBy("day").collect()[-1]
    whole = cq.model_summary(spark, root).collect()[0]
    for name in whole.asDict():
        if name == "p_sum":
            assert last[name] == pytest.approx(whole[name], rel=1e-12)
        else:
            assert last[name] == whole[name], name


def test_daily_snapshots_use_utc_days_in_any_session_zone(spark):
    root = sf_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = cq.daily_model_snapshots(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = sql_rows(root, cq.DAILY_MODEL_SNAPSHOTS_SQL)
    assert sorted((tuple(_norm(v) for v in r) for r in got), key=repr) == want


def test_cube_of_no_records_has_a_grand_total(spark):
    found = trends.corpus_cube(spark.createDataFrame([], RECORD_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(False, False, False, None, None, None, 0, 0, 0)]
