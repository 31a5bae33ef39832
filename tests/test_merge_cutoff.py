"""The default cutoff of the incremental merge is a UTC day in any session time zone."""

from tests.conftest import rows_of, sf_dir
from twofold.plans import stage_queries


def test_merge_cutoff_ignores_the_session_time_zone(spark):
    root = sf_dir("sf0.001")
    expected = rows_of(stage_queries.incremental_half_counts_merge(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert rows_of(stage_queries.incremental_half_counts_merge(spark, root)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
