"""Document quality rules whose thresholds come from the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twofold.llm.text import SPACE, chunks, mix, row_sums, segment_hashes, utf8, words
from twofold.session import materialize

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"]


def _repeated(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item: whether its row holds an equal one anywhere, and whether it holds one earlier."""
    held = pd.Series(mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return held.duplicated(keep=False).to_numpy(), held.duplicated().to_numpy()


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts that the rules use, for each text of a batch."""
    found = words(data, offsets)
    filled = ~SPACE[data]
    rows, at, hashes = found.windows(3)
    whole = found.first[rows + 1] - at >= 3
    twice, _ = _repeated(hashes[whole], rows[whole])
    at = at[whole][twice]
    covered = np.zeros(len(found.starts), bool)
    for i in range(3):
        covered[at + i] = True
    breaks = data == 10
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(breaks) + 1]))
    starts, ends = cuts[:-1], cuts[1:] - breaks[cuts[1:] - 1]
    with_word = np.diff(np.concatenate([[0], np.cumsum(filled)])[cuts]) > 0
    starts, ends = starts[with_word], ends[with_word]
    line_rows = np.searchsorted(offsets, starts, "right") - 1
    _, again = _repeated(segment_hashes(data, starts, ends), line_rows)
    per_row = lambda rows: np.bincount(rows, minlength=len(offsets) - 1)
    return {
        "n_words": found.counts,
        "word_chars": row_sums(filled & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": row_sums(SYMBOLS[data], offsets),
        "n_dup_lines": per_row(line_rows[again]),
        "n_repeat_words": row_sums(covered, found.first),
        "n_lines": per_row(line_rows),
        "n_upper": row_sums((data >= 65) & (data <= 90), offsets),
    }


def count_texts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every whole text; a null text has none of anything."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            counts = text_counts(*utf8(batch["text"]))
            kept = {name: batch[name] for name in ("doc_id", "lang", "source")}
            yield pa.record_batch(kept | {k: v.astype(np.int64) for k, v in counts.items()})

    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        count, "doc_id long, lang string, source string, " + ", ".join(f"{x} long" for x in COUNTS)
    )


#: The share that each rule limits, and how far above its group's usual range a share may always lie.
RULES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.02),
    "capitals": ("n_upper / greatest(word_chars, 1)", 0.05),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.35),
}
SMALL_GROUP = 100
#: Shares are counted in buckets, each of which reaches this much further than the one before.
GROWTH = 1.01
ZERO = -100_000  # the bucket of shares of 0


def _quantiles(buckets: DataFrame, groups: list[str]) -> DataFrame:
    """Median and 10 % quantile of each group and rule, and the group's ``size``."""
    whole = Window.partitionBy(*groups, "rule")
    so_far = F.sum("times").over(whole.orderBy("bucket"))
    placed = buckets.select(*groups, "rule", "bucket", so_far.alias("so_far"), F.sum("times").over(whole).alias("size"))
    at = lambda q: F.min(F.when(F.col("so_far") >= q * F.col("size"), F.col("bucket")))
    value = lambda bucket: F.when(bucket == ZERO, 0.0).otherwise(F.pow(F.lit(GROWTH), bucket))
    return placed.groupBy(*groups, "rule").agg(value(at(0.5)).alias("middle"), value(at(0.1)).alias("low"), F.first("size").alias("size"))


def adaptive_limits(counted: DataFrame) -> DataFrame:
    """The highest share that each rule allows, per language and source.

    A limit is the median plus six times the distance from the 10 % quantile to
    the median, plus the rule's slack. It depends only on the lower half of a
    group, so a source may be up to half junk without raising its limits. The
    quantiles come from counts in fixed logarithmic buckets, exact to one percent.
    Counts add up to the same in any order, so every run finds the same limits. The
    quantiles of a source with fewer than ``SMALL_GROUP`` documents are blended with its
    whole language's: each document adds the same weight to the source's own.
    """
    shares = [(rule, F.expr(share)) for rule, (share, _) in RULES.items()]
    bucket = lambda x: F.when(x > 0, F.ceil(F.ln(x) / F.lit(math.log(GROWTH)))).otherwise(ZERO).cast("int")
    listed = counted.select("lang", "source", F.inline(F.array(*(F.struct(F.lit(rule).alias("rule"), bucket(x).alias("bucket")) for rule, x in shares))))
    sketches = listed.groupBy("lang", "source", "rule", "bucket").agg(F.count(F.lit(1)).alias("times"))
    languages = sketches.groupBy("lang", "rule", "bucket").agg(F.sum("times").alias("times"))
    all_ = _quantiles(languages, ["lang"]).select(F.col("lang").alias("same_lang"), F.col("rule").alias("same_rule"), F.col("middle").alias("all_middle"), F.col("low").alias("all_low"))
    joined = _quantiles(sketches, ["lang", "source"]).join(all_, F.col("lang").eqNullSafe(F.col("same_lang")) & (F.col("rule") == F.col("same_rule")))

    own = F.least(F.lit(1.0), F.col("size") / SMALL_GROUP)
    middle, low = (own * F.col(x) + (1 - own) * F.col(f"all_{x}") for x in ("middle", "low"))
    limit = lambda rule, slack: F.max(F.when(F.col("rule") == rule, middle + 6 * (middle - low) + slack)).alias(f"max_{rule}")
    return joined.groupBy("lang", "source").agg(*(limit(rule, slack) for rule, (_, slack) in RULES.items()))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, limits and verdict of every document.

    Needs doc_id, lang, source and text; other columns are ignored. A document
    fails the base rules with under 50 words or when over half its words lie in
    repeated three-word runs. Otherwise it is kept unless a share exceeds its
    group's limit; ``failed`` names the rules it broke. Null languages and
    sources form groups of their own, and a null text has no words.
    """
    counted = materialize(count_texts(docs))
    limits = adaptive_limits(counted).select(F.col("lang").alias("to_lang"), F.col("source").alias("to_source"), *(f"max_{x}" for x in RULES))
    same = F.col("lang").eqNullSafe(F.col("to_lang")) & F.col("source").eqNullSafe(F.col("to_source"))
    broken = F.array(*(F.when(F.expr(share) > F.col(f"max_{rule}"), F.lit(rule)) for rule, (share, _) in RULES.items()))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.join(limits, same).withColumn("failed", F.array_compact(broken)).withColumn("base_failed", base)
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "failed")
