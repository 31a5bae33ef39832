"""Runnable model jobs that read from and write to paths the caller chooses.

    python -m twofold.plans.jobs records INPUT OUTPUT [--mode drop] [--estimator held_out --half 0]
    python -m twofold.plans.jobs lines INPUT OUTPUT [--mode drop]
    python -m twofold.plans.jobs sequencefiles INPUT OUTPUT [--mode drop]
    python -m twofold.plans.jobs documents INPUT OUTPUT
    python -m twofold.plans.jobs merge STAGE_LINES OUTPUT
    python -m twofold.plans.jobs resume RUN_DIR
    python -m twofold.plans.jobs good_turing INPUT OUTPUT [--mode drop]
    python -m twofold.plans.jobs kneser_ney INPUT OUTPUT [--mode drop]

The last two build other models; see :mod:`twofold.plans.smoothed_jobs` for
what they store.  Each of the others writes a run folder (see :mod:`twofold.plans.run_store`):

    lines         parquet copy of the values of SequenceFiles
    half_counts   parquet (ngram, c0, c1)         the reusable first stage
    total         json, one row (n_total)
    class_stats   parquet (half, r, t_r, n_r)
    class_probs   parquet (r, p)
    model         text lines ngram<TAB>p in model order
    rejected      invalid records or lines with their reason (drop mode)
    unwritable    model rows whose n-gram holds a TAB or line break

``settings.json`` keeps the estimator, so a resumed run ends as it began. Every
failure propagates to the caller.  The output folder must not exist, unless its
run stopped before the half counts were complete: no stage is ever overwritten.  Strict mode (the default) fails on the first
invalid record; drop mode leaves invalid input out and writes it, with the
reason, to ``rejected``.
"""

from __future__ import annotations

import argparse
import json
import sys
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.operators import counts
from twofold.operators.split import split_halves_by_id, split_halves_positional
from twofold.plans.model import HELD_OUT, POOLED, ModelStages, class_probabilities
from twofold.plans.run_store import RunStore, path_exists, read_text, write_text
from twofold.plans.smoothed_jobs import good_turing_job, kneser_ney_job
from twofold.operators.context import extract_context, sort_model
from twofold.operators.estimate import attach_probability
from twofold.sources import lines as line_src
from twofold.sources import records as record_src
from twofold.sources.documents import extract_ngrams
from twofold.sources.model_text import write_model_tsv
from twofold.sources.sequence import read_sequencefile_lines
from twofold.sources.stage import scan_stage

LINES = "lines"
HALF_COUNTS = "half_counts"
TOTAL = "total"
CLASS_STATS = "class_stats"
CLASS_PROBS = "class_probs"
MODEL = "model"
REJECTED = "rejected"
UNWRITABLE = "unwritable"
SMOOTHED_JOBS = {"good_turing": good_turing_job, "kneser_ney": kneser_ney_job}
STAGES = [HALF_COUNTS, TOTAL, CLASS_STATS, CLASS_PROBS, MODEL]


@dataclass
class JobReport:
    output: str
    n_total: int = 0
    rejected: int = 0
    unwritable: int = 0
    classes: int = 0
    stages: dict = field(default_factory=dict)

    def as_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)


def _start_run(spark: SparkSession, path: str, estimator: str, half: int) -> RunStore:
    """The store of a new run, or of one that stopped before its half counts were complete."""
    store = RunStore(spark, path)
    settings = f"{path}/settings.json"
    if path_exists(spark, path) and (store.complete(HALF_COUNTS) or not path_exists(spark, settings)):
        raise FileExistsError(f"output path already exists: {path}")
    write_text(spark, settings, json.dumps({"estimator": estimator, "half": half}))
    return store


def _store_rejected(spark: SparkSession, store: RunStore, rows: DataFrame) -> int:
    path = store.next_attempt(REJECTED)
    rows.write.mode("error").parquet(path)
    return spark.read.parquet(path).count()


def _write_counts_stage(store: RunStore, halves: DataFrame) -> str:
    path = store.next_attempt(HALF_COUNTS)
    halves.select("ngram", "c0", "c1").write.mode("error").parquet(path)
    return path


def _finish(spark: SparkSession, store: RunStore, halves_path: str, report: JobReport,
            estimator: str = POOLED, half: int = 0) -> JobReport:
    """Stages after the half counts: total, class stats and probabilities, model."""
    halves = spark.read.parquet(halves_path)
    stats_path = store.next_attempt(CLASS_STATS)
    counts.class_stats(counts.unpivot_halves(halves)).write.mode("error").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    n_total = int(counts.corpus_total_from_classes(stats).first()[0])
    total_path = store.next_attempt(TOTAL)
    spark.createDataFrame([(n_total,)], "n_total bigint").coalesce(1).write.mode("error").json(total_path)
    probs_path = store.next_attempt(CLASS_PROBS)
    class_probabilities(stats, n_total, estimator, half).write.mode("error").parquet(probs_path)
    probs = spark.read.parquet(probs_path)
    class_rows = probs.count()
    scored = attach_probability(counts.total_frequency(halves), probs, class_rows=class_rows)
    stages = ModelStages(halves, stats, n_total, probs, class_rows, scored)
    model_path = store.next_attempt(MODEL)
    text = write_model_tsv(stages.model(), model_path)
    unwritable = text.rejected
    n_bad = unwritable.count()
    if n_bad:
        unwritable.write.mode("error").parquet(store.next_attempt(UNWRITABLE))
    report.n_total = n_total
    report.classes = class_rows
    report.unwritable = n_bad
    report.stages = store.status(STAGES)
    return report


def run_records_job(spark: SparkSession, input_path: str, output: str, mode: str = record_src.STRICT,
                    estimator: str = POOLED, half: int = 0) -> JobReport:
    """Counted records (parquet) in, a complete run folder out; split by ``record_id`` parity."""
    store = _start_run(spark, output, estimator, half)
    report = JobReport(output)
    raw = record_src.read_ngram_records(spark, input_path)
    if mode == record_src.DROP:
        report.rejected = _store_rejected(spark, store, record_src.validate_records(raw))
    valid = record_src.valid_records(raw, mode)
    halves_path = _write_counts_stage(store, counts.half_counts(split_halves_by_id(valid)))
    return _finish(spark, store, halves_path, report, estimator, half)


def run_lines_job(spark: SparkSession, input_path: str, output: str, mode: str = record_src.STRICT,
                  estimator: str = POOLED, half: int = 0) -> JobReport:
    """Raw counted lines (parquet) in; split by the line's position in its shard."""
    store = _start_run(spark, output, estimator, half)
    return _model_from_lines(spark, store, line_src.read_record_lines(spark, input_path), mode, estimator, half)


def run_sequencefiles_job(spark: SparkSession, input_path: str, output: str, mode: str = record_src.STRICT,
                          estimator: str = POOLED, half: int = 0) -> JobReport:
    """SequenceFiles of counted lines in; split by the value's position in its file.

    The values are stored once as Parquet in the run folder (``lines``), which all
    later steps read.
    """
    store = _start_run(spark, output, estimator, half)
    path = store.next_attempt(LINES)
    read_sequencefile_lines(spark, input_path).write.mode("error").parquet(path)
    return _model_from_lines(spark, store, spark.read.parquet(path), mode, estimator, half)


def _model_from_lines(spark: SparkSession, store: RunStore, raw: DataFrame, mode: str, estimator: str, half: int) -> JobReport:
    report = JobReport(store.root)
    if mode == record_src.DROP:
        report.rejected = _store_rejected(spark, store, line_src.quarantine_bad_lines(raw))
    if mode == record_src.DROP:
        halves = counts.half_counts_of_marked(line_src.marked_line_split(raw))
    else:
        halves = counts.half_counts(split_halves_positional(line_src.parse_ngram_records(raw, mode)))
    halves_path = _write_counts_stage(store, halves)
    return _finish(spark, store, halves_path, report, estimator, half)


def run_documents_job(spark: SparkSession, input_path: str, output: str, n: int = 3,
                      estimator: str = POOLED, half: int = 0) -> JobReport:
    """Documents (parquet with doc_id, text) in; word n-grams split by ``doc_id`` parity."""
    store = _start_run(spark, output, estimator, half)
    docs = spark.read.parquet(input_path).select("doc_id", "text")
    halves_path = _write_counts_stage(store, counts.half_counts(extract_ngrams(docs, n)))
    return _finish(spark, store, halves_path, JobReport(output), estimator, half)


def run_merge_job(spark: SparkSession, input_path: str, output: str, run_ids: list[str] | None = None) -> JobReport:
    """Stage lines (parquet) of earlier runs in; their half counts are added up into a new run.

    ``run_ids`` names the runs to merge, by default all. Malformed lines are left
    out, and a sum that does not fit fails the job.
    """
    store = _start_run(spark, output, POOLED, 0)
    lines = spark.read.parquet(input_path)
    if run_ids is not None:
        lines = lines.where(F.col("run_id").isin(run_ids))
    entries = scan_stage(lines, HALF_COUNTS)
    halves_path = _write_counts_stage(store, entries.groupBy("ngram").agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1")))
    return _finish(spark, store, halves_path, JobReport(output))


def resume_run(spark: SparkSession, output: str) -> JobReport:
    """Finish a stopped run from its written half counts, with its own estimator, without reading the input again.

    Stages after the half counts are written again as new attempts, so any
    partial output of the stopped run is superseded, not reused.
    """
    store = RunStore(spark, output)
    halves_path = store.complete(HALF_COUNTS)
    if halves_path is None:
        raise FileNotFoundError(f"run {output} has no complete half counts; start it again from the input")
    path = f"{output}/settings.json"
    settings = json.loads(read_text(spark, path)) if path_exists(spark, path) else {}
    return _finish(spark, store, halves_path, JobReport(output), **settings)


def read_model_text(spark: SparkSession, run: str) -> DataFrame:
    """The model lines of a run's newest complete model, split into ``(ngram, p)``."""
    path = RunStore(spark, run).complete(MODEL)
    if path is None:
        raise FileNotFoundError(f"run {run} has no complete model")
    f = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(F.get(f, 0).alias("ngram"), F.get(f, 1).cast("double").alias("p"))


def read_run_model(spark: SparkSession, run: str) -> DataFrame:
    """``(ngram, w1, w2, p)`` in model order, from a finished run's stored half counts and class probabilities.

    Unlike the model text, this keeps n-grams that a text line cannot hold.
    """
    store = RunStore(spark, run)
    halves_path, probs_path = store.complete(HALF_COUNTS), store.complete(CLASS_PROBS)
    if halves_path is None or probs_path is None:
        raise FileNotFoundError(f"run {run} has no complete half counts and class probabilities")
    halves = spark.read.parquet(halves_path)
    probs = spark.read.parquet(probs_path)
    scored = attach_probability(counts.total_frequency(halves), probs)
    return sort_model(extract_context(scored).select("ngram", "w1", "w2", "p"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m twofold.plans.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["records", "lines", "sequencefiles", "documents", "merge", "resume", *SMOOTHED_JOBS])
    parser.add_argument("paths", nargs="+", help="INPUT OUTPUT, or RUN_DIR for resume")
    parser.add_argument("--mode", choices=[record_src.STRICT, record_src.DROP], default=record_src.STRICT)
    parser.add_argument("--estimator", choices=[POOLED, HELD_OUT], default=POOLED, help="how classes get their probability")
    parser.add_argument("--half", type=int, choices=[0, 1], default=0, help="half trained on by the held-out estimator")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("twofold").getOrCreate()
    if args.job in SMOOTHED_JOBS:
        SMOOTHED_JOBS[args.job](record_src.read_ngram_records(spark, args.paths[0]), args.paths[1], args.mode)
        print(json.dumps({"output": args.paths[1]}))
        return 0
    if args.job == "resume":
        report = resume_run(spark, args.paths[0])
    elif args.job == "merge":
        report = run_merge_job(spark, args.paths[0], args.paths[1])
    elif args.job == "records":
        report = run_records_job(spark, args.paths[0], args.paths[1], args.mode, args.estimator, args.half)
    elif args.job == "lines":
        report = run_lines_job(spark, args.paths[0], args.paths[1], args.mode, args.estimator, args.half)
    elif args.job == "sequencefiles":
        report = run_sequencefiles_job(spark, args.paths[0], args.paths[1], args.mode, args.estimator, args.half)
    else:
        report = run_documents_job(spark, args.paths[0], args.paths[1], estimator=args.estimator, half=args.half)
    print(report.as_json())
    return 0


if __name__ == "__main__":
    sys.exit(main())
