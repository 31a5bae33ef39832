"""Structured Streaming versions of the loading and counting jobs.

Every job takes a streaming DataFrame (from any source: a landing folder of
files, a message queue) and publishes its result to a folder of numbered
versions, one per micro-batch (:class:`VersionedTable`).  The stream's
checkpoint holds source offsets and operator state together, so a job
stopped at any point resumes from its last committed batch; publishing is
idempotent per batch, so a batch replayed after a crash adds nothing twice.
"""
