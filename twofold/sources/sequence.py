"""Hadoop SequenceFiles of counted lines: the values are the lines, the keys are dropped.

Spark SQL has no SequenceFile data source, so this reader goes through the
RDD API: each task deserialises its split's Writables and hands the values
to Python, which is slower than a columnar scan and unavailable over Spark
Connect.  For repeated use, read once and keep the lines as Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

LINE_VALUE_SCHEMA = "value string"
LINES_SCHEMA = "line_id bigint, shard string, line_no bigint, line string"


def read_sequencefile_values(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """``(value)``: the ``Text`` values of the SequenceFiles under ``path``, keys ignored."""
    pairs = spark.sparkContext.sequenceFile(path, minSplits=min_partitions)
    return spark.createDataFrame(pairs.map(lambda kv: (kv[1],)), LINE_VALUE_SCHEMA)



def read_sequencefile_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, shard, line_no, line)``: the values with their file and 0-based place in it.

    ``line_id`` repeats the place. However many tasks share a file, places are
    the same: a first pass counts the values of each task's part, and only these
    counts reach the driver.
    """
    files = [r.path for r in spark.read.format("binaryFile").load(path).select("path").orderBy("path").collect()]
    if not files:
        return spark.createDataFrame([], LINES_SCHEMA)
    each = [spark.sparkContext.sequenceFile(file) for file in files]
    owner = [file for file, pairs in zip(files, each) for _ in range(pairs.getNumPartitions())]
    pairs = spark.sparkContext.union(each)
    sizes = pairs.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    starts = [0] * len(owner)
    for i in range(1, len(owner)):
        starts[i] = starts[i - 1] + sizes[i - 1] if owner[i] == owner[i - 1] else 0

    def place(part: int, rows: Iterable) -> Iterator[tuple]:
        return ((at, owner[part], at, value) for at, (_, value) in enumerate(rows, starts[part]))

    return spark.createDataFrame(pairs.mapPartitionsWithIndex(place), LINES_SCHEMA)
