"""The ordered model as text: ``ngram<TAB>p`` lines, no header, no quoting.

The CSV writer is not used: it would quote n-grams holding ``"`` and trim
leading spaces.  Lines are written with the plain text writer, one file per
partition of the sorted model, so reading the files in name order gives the
model order.  N-grams holding a TAB, LF or CR would break the layout; they
are left out and reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twofold.functions.text import context_parts, java_double_text
from twofold.session import materialize
from twofold.sources.stage import text_unsafe


@dataclass
class ModelText:
    """What a model write produced: numbered lines and refused rows."""

    lines: DataFrame  # position, line
    rejected: DataFrame  # ngram, p


def number_rows(ordered: DataFrame) -> DataFrame:
    """``ordered`` plus ``position``, its 1-based place in the whole order.

    The rows are first kept in the shared checkpoint folder, so partition
    contents and order are fixed.  Each row's index inside its partition is
    then added to the number of rows in all earlier partitions; the table of
    per-partition counts has one row per partition, so it is broadcast.
    """
    fixed = materialize(ordered)
    tagged = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        "position", F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1
    )
    return numbered.drop("_pid", "_idx", "_off")


def model_lines(model: DataFrame) -> ModelText:
    """Numbered text lines of an ordered model, and the rows that cannot be written."""
    rejected = model.where(text_unsafe()).select("ngram", "p")
    writable = model.where(~text_unsafe()).select(
        F.concat(F.col("ngram"), F.lit("\t"), java_double_text("p")).alias("line")
    )
    numbered = number_rows(writable)
    return ModelText(numbered.select("position", "line"), rejected)


def write_model_tsv(model: DataFrame, path: str) -> ModelText:
    """Write the ordered model under ``path`` (which must not exist) as text lines.

    Returns the written lines with their positions and the rejected rows.
    """
    text = model_lines(model)
    # Numbering keeps each partition's rows in place, so the files come out
    # in model order without another sort.
    text.lines.select(F.col("line").alias("value")).write.mode("error").text(path)
    return text


#: A finite probability as Java prints it.
SCORE_PATTERN = r"\A[0-9]+\.[0-9]+(E-?[0-9]+)?\z"


def read_model_folder(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """The lines ``(run_id, part_file, line_no, line)`` of a model's text files, all malformed ones included.

    Large files are read in blocks; a line's number follows from its block and its place there.
    """
    lines = spark.read.text(path).select(
        F.lit(run_id).alias("run_id"),
        F.col("_metadata.file_name").alias("part_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    )
    number = F.row_number().over(Window.partitionBy("part_file").orderBy("_block", "_place")) - 1
    return lines.select("run_id", "part_file", number.cast("bigint").alias("line_no"), "line")


def _fault() -> Column:
    """Why a line is no model row: ``no_score``, ``extra_fields``, ``bad_score``, or null for a good line."""
    fields = F.split("line", "\t", -1)
    score = F.get(fields, 1)
    finite = score.rlike(SCORE_PATTERN) & (score.try_cast("double") < float("inf"))
    return (
        F.when(F.size(fields) < 2, "no_score")
        .when(F.size(fields) > 2, "extra_fields")
        .when(~F.coalesce(finite, F.lit(False)), "bad_score")
    )


def scan_model_lines(lines: DataFrame) -> DataFrame:
    """``(run_id, position, ngram, w1, w2, p)`` of the well-formed lines of stored models.

    ``position`` is the line's 1-based place in its run: files in name order, then
    ``line_no``, then ``line_id`` if there is one. Lines are numbered within their
    file, and files by the lines before them, so no task holds a whole run.
    """
    earlier = Window.partitionBy("run_id").orderBy("part_file").rowsBetween(Window.unboundedPreceding, -1)
    files = lines.groupBy("run_id", "part_file").agg(F.count(F.lit(1)).alias("_lines"))
    files = files.select("run_id", "part_file", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    order = [x for x in ("line_no", "line_id") if x in lines.columns]
    in_file = F.row_number().over(Window.partitionBy("run_id", "part_file").orderBy(*order))
    placed = lines.withColumn("_in_file", in_file).join(files, ["run_id", "part_file"]).withColumn("_fault", _fault())
    fields = F.split("line", "\t", -1)
    rows = placed.where("_fault is null").select(
        "run_id", (F.col("_before") + F.col("_in_file")).alias("position"), F.get(fields, 0).alias("ngram"), F.get(fields, 1).cast("double").alias("p")
    )
    words = context_parts("ngram")
    w1, w2 = (F.when(F.size(words) > 1, F.get(words, i)).alias(f"w{i + 1}") for i in (0, 1))
    return rows.select("run_id", "position", "ngram", w1, w2, "p")


def report_model_lines(lines: DataFrame) -> DataFrame:
    """``(run_id, lines, no_score, extra_fields, bad_score)``: how many lines each run has, and the malformed ones."""
    faults = [F.count_if(F.col("_fault") == x).alias(x) for x in ("no_score", "extra_fields", "bad_score")]
    marked = lines.select("run_id", F.coalesce(_fault(), F.lit("")).alias("_fault"))
    return marked.groupBy("run_id").agg(F.count(F.lit(1)).alias("lines"), *faults)
