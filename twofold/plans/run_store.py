"""A run folder: one sub-folder per stage, each written in numbered attempts.

    <run>/<stage>/attempt=0000/...   (complete when it holds _SUCCESS)

Spark's file committer writes ``_SUCCESS`` only after every task of a write
has committed, so a stage is complete exactly when one of its attempts has
that marker.  A restarted run never deletes or overwrites earlier output:
it writes the next attempt, and readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier one of that name."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


class RunStore:
    """Stages of one model run under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _attempts(self, stage: str) -> list[int]:
        names = list_dirs(self.spark, f"{self.root}/{stage}")
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("attempt="))

    def attempt_path(self, stage: str, attempt: int) -> str:
        return f"{self.root}/{stage}/attempt={attempt:04d}"

    def complete(self, stage: str) -> str | None:
        """Path of the newest complete attempt of ``stage``, or None."""
        for a in reversed(self._attempts(stage)):
            path = self.attempt_path(stage, a)
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def next_attempt(self, stage: str) -> str:
        """A fresh attempt folder for ``stage``, after any earlier one."""
        attempts = self._attempts(stage)
        return self.attempt_path(stage, (attempts[-1] + 1) if attempts else 0)

    def status(self, stages: list[str]) -> dict[str, str | None]:
        return {s: self.complete(s) for s in stages}
