"""Stage files: the tab-separated text tables a model run leaves behind.

Four layouts, one record per line:

    half_counts   ngram<TAB>c0:c1
    class_stats   half:r<TAB>T:Nr
    class_probs   r<TAB>p
    scored        ngram<TAB>p

Doubles are written and read the Java way (``0.0``, ``1.2345E-7``).  A line
is well formed only when it has exactly one TAB and its numeric fields are
plain non-negative base-10 integers (64-bit) or Java doubles.  Readers take
a table of lines ``(run_id, layout, part_file, line_no, line)``; a file
listed twice after a retried task gives the same line at the same position
twice, and each position is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.functions.text import has_line_break, has_tab, is_plain_uint64, java_double_text

HALF_COUNTS = "half_counts"
CLASS_STATS = "class_stats"
CLASS_PROBS = "class_probs"
SCORED = "scored"
LAYOUTS = (HALF_COUNTS, CLASS_STATS, CLASS_PROBS, SCORED)

POSITION = ["run_id", "part_file", "line_no"]

# A double as Java writes and reads it: optional sign, then NaN, Infinity,
# or decimal digits with an optional point and exponent.
JAVA_DOUBLE_PATTERN = r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _pair(text: Column) -> Column:
    return F.split(text, ":", -1)


def _two_uints(text: Column) -> Column:
    parts = _pair(text)
    return (F.size(parts) == 2) & is_plain_uint64(F.get(parts, 0)) & is_plain_uint64(F.get(parts, 1))


def _java_double(text: Column) -> Column:
    return F.coalesce(text.rlike(JAVA_DOUBLE_PATTERN), F.lit(False))


def _is_finite(p: Column) -> Column:
    return ~F.isnan(p) & (F.abs(p) != F.lit(float("inf")))


def parse_layout_columns(line: Column, layout: str) -> tuple[Column, list[Column]]:
    """``(ok, typed fields)`` of a line in ``layout``; ``ok`` is never null."""
    f = _fields(line)
    one_tab = F.size(f) == 2
    head, tail = F.get(f, 0), F.get(f, 1)
    if layout == HALF_COUNTS:
        ok = one_tab & _two_uints(tail)
        cols = [
            head.alias("ngram"),
            F.get(_pair(tail), 0).try_cast("bigint").alias("c0"),
            F.get(_pair(tail), 1).try_cast("bigint").alias("c1"),
        ]
    elif layout == CLASS_STATS:
        left = _pair(head)
        ok = (
            one_tab
            & (F.size(left) == 2)
            & F.get(left, 0).isin("0", "1")
            & is_plain_uint64(F.get(left, 1))
            & _two_uints(tail)
        )
        cols = [
            F.get(left, 0).try_cast("int").alias("half"),
            F.get(left, 1).try_cast("bigint").alias("r"),
            F.get(_pair(tail), 0).try_cast("bigint").alias("t_r"),
            F.get(_pair(tail), 1).try_cast("bigint").alias("n_r"),
        ]
    elif layout == CLASS_PROBS:
        ok = one_tab & is_plain_uint64(head) & _java_double(tail)
        cols = [head.try_cast("bigint").alias("r"), tail.try_cast("double").alias("p")]
    elif layout == SCORED:
        p = tail.try_cast("double")
        ok = one_tab & _java_double(tail) & F.coalesce(_is_finite(p), F.lit(False))
        cols = [head.alias("ngram"), p.alias("p")]
    else:
        raise ValueError(f"unknown layout {layout!r}; use one of {LAYOUTS}")
    return F.coalesce(ok, F.lit(False)), cols


def parse_layout(lines: DataFrame, layout: str, line_col: str = "line") -> DataFrame:
    """Every line with ``ok`` (well formed) and the typed fields of ``layout``."""
    ok, cols = parse_layout_columns(F.col(line_col), layout)
    return lines.select(*lines.columns, ok.alias("ok"), *cols)


def _layout_columns(layout: str) -> list[str]:
    return {
        HALF_COUNTS: ["ngram", "c0", "c1"],
        CLASS_STATS: ["half", "r", "t_r", "n_r"],
        CLASS_PROBS: ["r", "p"],
        SCORED: ["ngram", "p"],
    }[layout]


def stage_positions(stage_lines: DataFrame, layout: str) -> DataFrame:
    """The lines of one layout, one row per ``(run_id, part_file, line_no)``."""
    return stage_lines.where(F.col("layout") == layout).dropDuplicates(POSITION)


def scan_stage(stage_lines: DataFrame, layout: str, run_id: str | Column | None = None) -> DataFrame:
    """Typed rows of the well-formed lines of ``layout``, keyed by position.

    ``run_id`` restricts the scan to one run; without it every run is read.
    """
    if run_id is not None:
        stage_lines = stage_lines.where(F.col("run_id") == (run_id if isinstance(run_id, Column) else F.lit(run_id)))
    parsed = parse_layout(stage_positions(stage_lines, layout), layout)
    return parsed.where("ok").select(*POSITION, *_layout_columns(layout))


def malformed_per_run(stage_lines: DataFrame, layout: str) -> DataFrame:
    """``(run_id, malformed)``: positions of ``layout`` that fail its rule, per run."""
    parsed = parse_layout(stage_positions(stage_lines, layout), layout)
    return parsed.groupBy("run_id").agg(F.count(F.when(~F.col("ok"), F.lit(1))).alias("malformed"))


def _layout_ok(line: Column, layout: str) -> Column:
    """Whether ``line`` is well formed in ``layout`` (never null)."""
    return parse_layout_columns(line, layout)[0]


def _non_finite(line: Column) -> Column:
    """A well-formed score field that holds NaN or an infinity."""
    f = _fields(line)
    tail = F.get(f, 1)
    return F.coalesce((F.size(f) == 2) & _java_double(tail) & ~_is_finite(tail.try_cast("double")), F.lit(False))


def validate_stage_lines(stage_lines: DataFrame) -> DataFrame:
    """Per ``(run_id, layout)``: positions, repeated rows, malformed and non-finite positions.

    One scan: rows are first collapsed to one per position (a re-listed
    file repeats whole rows), then counted per run and layout.  Layouts
    other than the four known ones are counted but not checked.
    """
    per_position = stage_lines.groupBy("run_id", "layout", "part_file", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("line").alias("line")
    )
    line = F.col("line")
    ok = F.lit(True)
    for layout in reversed(LAYOUTS):
        ok = F.when(F.col("layout") == layout, _layout_ok(line, layout)).otherwise(ok)
    non_finite = F.col("layout").isin(CLASS_PROBS, SCORED) & _non_finite(line)
    return per_position.groupBy("run_id", "layout").agg(
        F.count(F.lit(1)).alias("positions"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated"),
        F.count(F.when(~ok, F.lit(1))).alias("malformed"),
        F.count(F.when(non_finite, F.lit(1))).alias("non_finite"),
    )


def stage_line(df: DataFrame, layout: str) -> Column:
    """The text line of one stage row in ``layout``."""
    if layout == HALF_COUNTS:
        return F.concat(F.col("ngram"), F.lit("\t"), F.col("c0").cast("string"), F.lit(":"), F.col("c1").cast("string"))
    if layout == CLASS_STATS:
        return F.concat(
            F.col("half").cast("string"), F.lit(":"), F.col("r").cast("string"), F.lit("\t"),
            F.col("t_r").cast("string"), F.lit(":"), F.col("n_r").cast("string"),
        )
    if layout == CLASS_PROBS:
        return F.concat(F.col("r").cast("string"), F.lit("\t"), java_double_text("p"))
    if layout == SCORED:
        return F.concat(F.col("ngram"), F.lit("\t"), java_double_text("p"))
    raise ValueError(f"unknown layout {layout!r}")


def text_unsafe(col: str = "ngram") -> Column:
    return has_tab(col) | has_line_break(col)


def write_stage(df: DataFrame, path: str, layout: str, fmt: str = "text") -> DataFrame:
    """Save a stage table under ``path``; the path must not exist yet.

    ``text`` writes the layout's lines as UTF-8 text with no header or
    quoting; n-grams holding a TAB, LF or CR cannot be written that way and
    are returned as refused rows instead.  ``parquet`` keeps every row and
    returns no refusals.
    """
    cols = _layout_columns(layout)
    if fmt == "parquet":
        df.select(*cols).write.mode("error").parquet(path)
        return df.sparkSession.createDataFrame([], df.select(*cols).schema)
    if fmt != "text":
        raise ValueError("fmt must be 'text' or 'parquet'")
    if "ngram" in cols:
        refused = df.where(text_unsafe()).select(*cols)
        writable = df.where(~text_unsafe())
    else:
        refused = df.sparkSession.createDataFrame([], df.select(*cols).schema)
        writable = df
    writable.select(stage_line(writable, layout).alias("value")).write.mode("error").text(path)
    return refused


def read_stage_text(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Typed rows from a text stage folder written by :func:`write_stage`."""
    raw = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_layout(raw, layout).where("ok").select(*_layout_columns(layout))
