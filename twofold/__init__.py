"""twofold: next-word prediction tables from counted n-grams, built on Spark.

The engine splits a corpus of counted n-grams into two halves, computes
frequency-of-frequency statistics in each half, scores every n-gram by
two-way deleted estimation (cross-validated smoothing, Manning and Schuetze
1999, ch. 6) and lists each two-word context's continuations from most to
least probable.  Every step is a DataFrame -> DataFrame function, so the
whole job is one Catalyst plan that Spark partitions, pipelines and
shuffles on its own.

Subpackages:

* ``sources``   -- readers and writers: counted records, raw counted lines,
                   stage text files, SequenceFiles, documents, model text.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- the estimation steps and the reports built on them.
* ``plans``     -- whole jobs and the named queries over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the loading jobs.
"""

__version__ = "0.1.0"
