"""Two-way split of the records into half 0 and half 1.

Each record goes to one half with its whole count.  Splitting by the parity
of a stable id makes the split independent of file layout and partitioning.
The positional split follows the legacy job's counter, which alternated by the
line's place in its shard file; it depends on how the data was laid out.

Never split on a hash of the n-gram: every n-gram would fall into a single
half and every held-out count would be 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_halves_by_id(records: DataFrame, id_col: str = "record_id", count_col: str = "match_count") -> DataFrame:
    """``(record_id, ngram, cnt, half)`` with ``half = id mod 2``; repeats stay repeats."""
    return records.select(
        F.col(id_col).alias(id_col),
        "ngram",
        F.col(count_col).alias("cnt"),
        F.pmod(F.col(id_col), F.lit(2)).cast("int").alias("half"),
    )


def split_halves_positional(parsed_lines: DataFrame, position_col: str = "line_no") -> DataFrame:
    """``(line_id, ngram, cnt, half)`` with ``half = line position mod 2``.

    The position counts every line of the shard, valid or not, so it must be
    the stored position, not a row number over the valid lines.
    """
    return parsed_lines.select(
        "line_id",
        "ngram",
        "cnt",
        F.pmod(F.col(position_col), F.lit(2)).cast("int").alias("half"),
    )
