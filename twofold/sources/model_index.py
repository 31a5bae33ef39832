"""A finished model stored for lookups: small batches read only the blocks they need.

Rows are ranked once. Each context's rows are cut into pages of ``PAGE`` ranks, and
context and page decide the block, a folder of its own. The blocks that a batch needs
follow from its contexts and limits alone, and Spark opens no other. A context with
very many continuations is spread over many blocks, of which a request reads the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators.context import join_requests, rank_in_context
from twofold.plans.run_store import path_exists

PAGE = 1000


def _block(page: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64("w1", "w2", page), F.lit(blocks)).cast("int").alias("block")


def write_model_index(model: DataFrame, path: str, rows_per_block: int = 1_000_000) -> None:
    """Store ``model`` (ngram, w1, w2, p) at the new folder ``path``. A repeated n-gram counts once, with its largest p."""
    spark = model.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")
    ranked = rank_in_context(model.groupBy("ngram", "w1", "w2").agg(F.max("p").alias("p")))
    blocks = ranked.count() // rows_per_block + 1
    placed = ranked.select("w1", "w2", "rank", "ngram", "p", _block(F.floor((F.col("rank") - 1) / PAGE), blocks))
    placed.repartition("block").sortWithinPartitions("block", "w1", "w2", "rank").write.partitionBy("block").parquet(f"{path}/rows")
    spark.createDataFrame([(blocks,)], "blocks int").coalesce(1).write.json(f"{path}/settings")


def needed_blocks(spark: SparkSession, path: str, requests: DataFrame) -> list[int]:
    """The blocks that can hold answers to ``requests``: at most as many as there are."""
    blocks = spark.read.schema("blocks int").json(f"{path}/settings").first().blocks
    asked = requests.where("w1 is not null and w2 is not null and k > 0")
    pages = asked.withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("k") - 1) / PAGE))))
    return sorted(r.block for r in pages.select(_block(F.col("page"), blocks)).distinct().collect())


def look_up(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """``(request_id, rank, ngram, p)``: the ``k`` best rows of each request's context in a stored model.

    A request without an answer gives one row of nulls.
    """
    needed = needed_blocks(spark, path, requests)
    schema = "w1 string, w2 string, rank long, ngram string, p double, block int"
    rows = spark.read.schema(schema).parquet(f"{path}/rows").where(F.col("block").isin(needed))
    most = requests.agg(F.coalesce(F.max("k"), F.lit(0))).first()[0]
    return join_requests(requests, rows.where(F.col("rank") <= most), int(most))
