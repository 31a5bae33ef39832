"""Readers and writers: records, raw lines, SequenceFiles, stage files, documents, model text."""
