"""Whole jobs for models whose scores add up: counted records in, tables and model files out.

Every output folder must be new. What a job returns is read back from what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators import good_turing, kneser_ney
from twofold.operators.context import extract_context, sort_model
from twofold.operators.estimate import attach_probability
from twofold.plans.table_jobs import write_new_table
from twofold.sources.model_text import write_model_tsv
from twofold.sources.records import DROP, valid_records


def good_turing_job(records: DataFrame, output: str, mode: str = DROP) -> DataFrame:
    """A model in which every n-gram that occurs has a positive score.

    Stores ``counts`` (ngram, r), ``classes`` (r, n_r, r_star, p, unseen), ``summary`` (n_total
    and the share left for unseen n-grams) and ``model``, the ordered text. Returns
    ``(ngram, w1, w2, p)`` in model order.
    """
    counted = valid_records(records, mode).groupBy("ngram").agg(F.sum("match_count").alias("r")).where("r > 0")
    freq = write_new_table(counted, f"{output}/counts")
    classes = write_new_table(good_turing.adjusted_counts(freq), f"{output}/classes")
    totals = classes.agg(F.coalesce(F.sum(F.col("r") * F.col("n_r")), F.lit(0)).alias("n_total"), F.coalesce(F.max("unseen"), F.lit(1.0)).alias("unseen"))
    write_new_table(totals, f"{output}/summary", "json")
    model = sort_model(extract_context(attach_probability(freq, classes)).select("ngram", "w1", "w2", "p"))
    write_model_tsv(model, f"{output}/model")
    return model


def kneser_ney_job(records: DataFrame, output: str, mode: str = DROP) -> DataFrame:
    """A next-word model whose scores sum to 1 in every context.

    Stores the tables of :class:`~twofold.operators.kneser_ney.BackoffModel`, one folder
    each. Returns the stored ``(w1, w2, w3, p)``.
    """
    found = kneser_ney.estimate(kneser_ney.trigram_counts(valid_records(records, mode)))
    for name, table in found.tables().items():
        write_new_table(table, f"{output}/{name}")
    return read_backoff_model(records.sparkSession, output).model


def read_backoff_model(spark: SparkSession, path: str) -> kneser_ney.BackoffModel:
    """The tables that :func:`kneser_ney_job` stored."""
    return kneser_ney.BackoffModel(**{x: spark.read.parquet(f"{path}/{x}") for x in ("model", "contexts", "pairs", "middles", "words")})
