"""Structured Streaming versions of the ingest, scoring and metric jobs.

Every job keeps its checkpoint under the run folder, so a stopped query
restarted with the same folder resumes where it stopped, with nothing lost and
nothing repeated: file sinks commit each micro-batch exactly once, and
``foreachBatch`` writers overwrite the folder of their batch id, so a replayed
batch replaces its own earlier attempt.
"""
