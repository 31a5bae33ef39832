"""Jobs that write their result as a table of its own and hand back what they wrote.

Every output path must be new: a job never overwrites or removes anything.
What a job returns is read back from the files it committed, so a caller
sees exactly the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.operators import counts, quality, stage_model
from twofold.plans.run_store import path_exists
from twofold.sources import lines as line_src
from twofold.sources.records import DROP, STRICT
from twofold.sources.model_text import write_model_tsv
from twofold.streaming.versioned import VersionedTable


def write_new_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (which must not exist) and read the stored rows back."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")
    df.write.mode("error").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def dedupe_records_job(records: DataFrame, output: str) -> DataFrame:
    """Keep one copy of every ``record_id`` and store the result at ``output``."""
    return write_new_table(quality.dedupe_records(records), output)


def quarantine_lines_job(lines: DataFrame, output: str) -> DataFrame:
    """Store the raw lines that cannot be parsed, with their reason, as a table of their own."""
    return write_new_table(line_src.quarantine_bad_lines(lines), output)


def parse_lines_job(lines: DataFrame, records_out: str, quarantine_out: str, mode: str = STRICT) -> DataFrame:
    """Parse raw lines into a records table.

    Strict mode fails on the first invalid line and writes nothing under
    ``quarantine_out``; drop mode first stores the invalid lines with their
    reason there, then the valid records under ``records_out``.
    """
    if mode == DROP:
        write_new_table(line_src.quarantine_bad_lines(lines), quarantine_out)
    return write_new_table(line_src.parse_ngram_records(lines, mode), records_out)


def count_halves_stage(halves: DataFrame, output: str) -> DataFrame:
    """Store half counts at ``output/half_counts`` and N at ``output/total``.

    Sums are 64-bit and ANSI mode is on, so a count that would overflow
    fails the job instead of wrapping.  Returns ``(ngram, c0, c1, n_total)``.
    """
    stored = write_new_table(halves.select("ngram", "c0", "c1"), f"{output}/half_counts")
    total = write_new_table(counts.corpus_total(stored).coalesce(1), f"{output}/total", fmt="json")
    return stored.withColumn("n_total", total.select(F.col("n_total").cast("bigint")).scalar())


def estimate_classes_stage(entries: DataFrame, output: str) -> DataFrame:
    """Store per-half class statistics and pooled class probabilities; return ``(r, t_r, n_r, p)``."""
    stats, classes = stage_model.estimate_classes(entries)
    write_new_table(stats, f"{output}/class_stats")
    return write_new_table(classes.select("r", "t_r", "n_r", "p"), f"{output}/class_probs")


def score_and_order_stage(entries: DataFrame, probs: DataFrame, output: str) -> DataFrame:
    """Store the scored entries and the ordered model text; return the model ``(ngram, w1, w2, p)``."""
    scored = write_new_table(stage_model.score_entries(entries, probs), f"{output}/scored")
    model = stage_model.ordered_entries(scored)
    write_model_tsv(model, f"{output}/model")
    return model


def merge_half_counts_batch(stored: VersionedTable, batch_id: int, new_halves: DataFrame) -> DataFrame:
    """Add one batch of half counts to a stored, versioned half-count table.

    Version ``batch_id`` is the table after that batch.  The merged table is
    committed as one new version, so readers switch over at once.  If that
    version is already complete, the batch was merged before and nothing is
    added again.
    """
    if stored.complete_path(batch_id) is None:
        prior = stored.latest()
        if prior is not None and prior > batch_id:
            raise ValueError(f"batch {batch_id} is older than stored version {prior}")
        merged = new_halves if prior is None else stage_model.merge_half_counts(stored.read(prior), new_halves)
        stored.publish(merged.select("ngram", "c0", "c1"), batch_id)
    return stored.read(batch_id)

