"""Streaming jobs.  Each ``start_*`` returns the running ``StreamingQuery``.

``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` to drain what has arrived and stop, or
``{"processingTime": "1 minute"}`` for a job that keeps running).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twofold.operators import counts
from twofold.operators.context import join_requests, rank_in_context
from twofold.operators.split import split_halves_by_id
from twofold.plans.model import stages_from_halves
from twofold.plans.table_jobs import merge_half_counts_batch
from twofold.session import materialize
from twofold.sources import lines as line_src
from twofold.sources import records as record_src
from twofold.streaming.versioned import VersionedTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large operator state (half counts, seen ids) on local disk via RocksDB.

    Only applied when the session has no state store provider set.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _start(df: DataFrame, checkpoint: str, batch_fn, output_mode: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.foreachBatch(batch_fn)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_half_counts(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running half counts of valid records, published in full after each batch.

    The per-n-gram sums live in the stream's state store; each batch
    publishes the complete table as a new version of ``out``.  The sums do
    not depend on how rows are cut into batches or on arrival order.

    Every batch rewrites the whole table, so its cost grows with the number
    of distinct n-grams, not with the batch.  For a very large corpus, run
    it on a long trigger so that each rewrite covers many arrivals.
    """
    spark = records.sparkSession
    use_rocksdb_state(spark)
    table = VersionedTable(spark, out, owner=checkpoint)
    halves = counts.half_counts(split_halves_by_id(record_src.valid_records(records)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch, batch_id)

    return _start(halves, checkpoint, publish, "complete", trigger, "half_counts")


def start_dedupe_records(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """First copy of every ``record_id``; the seen ids are kept as stream state.

    Copies may arrive days apart, so the state is not bounded by a
    watermark: an id is forgotten never, and each is emitted once.  Each
    batch's new rows are published as their own version of ``out``.
    """
    spark = records.sparkSession
    use_rocksdb_state(spark)
    table = VersionedTable(spark, out, owner=checkpoint)
    first = records.dropDuplicates(["record_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch, batch_id)

    return _start(first, checkpoint, publish, "append", trigger, "dedupe_records")


def start_parse_lines(lines: DataFrame, out: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse raw lines as they arrive: good records to ``out``, bad lines to ``quarantine``."""
    spark = lines.sparkSession
    good_table = VersionedTable(spark, out, owner=checkpoint)
    bad_table = VersionedTable(spark, quarantine, owner=checkpoint)

    def publish(batch: DataFrame, batch_id: int) -> None:
        classified = line_src.classify_lines(batch).persist()
        try:
            good_table.publish(
                classified.where(F.col("reason").isNull()).select("line_id", "shard", "line_no", "ngram", "cnt"), batch_id
            )
            bad_table.publish(
                classified.where(F.col("reason").isNotNull()).select("line_id", "shard", "line_no", "line", "reason"),
                batch_id,
            )
        finally:
            classified.unpersist()

    return _start(lines, checkpoint, publish, "append", trigger, "parse_lines")


def start_hourly_load_counts(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rows, valid rows and occurrences per UTC hour of ``loaded_at``.

    No watermark: a row loaded late still lands in its hour.  State holds
    one row per hour, so it grows with the time span, not with the data.
    """
    valid = record_src.is_valid()
    hourly = records.groupBy(F.window("loaded_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, F.lit(1))).alias("valid_rows"),
        F.coalesce(F.sum(F.when(valid, F.col("match_count"))), F.lit(0).cast("bigint")).alias("occurrences"),
    )
    out_df = hourly.select(F.col("w.start").alias("hour_start"), "rows", "valid_rows", "occurrences")
    table = VersionedTable(records.sparkSession, out, owner=checkpoint)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch, batch_id)

    return _start(out_df, checkpoint, publish, "complete", trigger, "hourly_load_counts")


def start_model_refresh(
    records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, quarantine: str | None = None
) -> StreamingQuery:
    """Publish a fresh model after every batch, built from all records so far.

    Half counts are kept as a versioned table beside the model: version v is
    version v-1 plus the batch's valid records, so a replayed batch finds
    its version already complete and changes nothing.  Invalid records go
    to the quarantine folder with their reason.  Each model version is
    published only after it is fully written.
    """
    spark = records.sparkSession
    halves_table = VersionedTable(spark, f"{out}/half_counts", owner=checkpoint)
    model_table = VersionedTable(spark, f"{out}/model", owner=checkpoint)
    bad_table = VersionedTable(spark, quarantine or f"{out}/quarantine", owner=checkpoint)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        bad_table.publish(record_src.validate_records(batch), batch_id)
        delta = counts.half_counts(split_halves_by_id(record_src.valid_records(batch)))
        halves = merge_half_counts_batch(halves_table, batch_id, delta)
        if model_table.complete_path(batch_id) is None:
            model = stages_from_halves(halves, halves_stored=True).model()
            model_table.publish(model, batch_id)

    return _start(records, checkpoint, refresh, "append", trigger, "model_refresh")


def start_answer_requests(
    requests: DataFrame, model: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Answer lookups as they arrive against a fixed, ranked model.

    ``model`` is ranked once and kept; each batch cuts it to the batch's
    largest ``k`` and joins on the context.
    """
    spark = requests.sparkSession
    ranked = materialize(rank_in_context(model.select("ngram", "w1", "w2", "p")))
    table = VersionedTable(spark, out, owner=checkpoint)

    def answer(batch: DataFrame, batch_id: int) -> None:
        if table.complete_path(batch_id) is not None:
            return
        max_k = batch.agg(F.max("k")).first()[0] or 0
        best = ranked.where(F.col("rank") <= F.lit(int(max_k)))
        table.publish(join_requests(batch, best, int(max_k)), batch_id)

    return _start(requests, checkpoint, answer, "append", trigger, "answer_requests")
