"""Structured Streaming jobs over the landed feeds.

Every job is one streaming query with its checkpoint under the session's
``spark.checkpoint.dir`` (shared storage on a cluster), so a restarted job
resumes from its last committed batch. Sinks are either Spark's file sink,
which commits each batch exactly once, or ``foreachBatch`` merges that are
idempotent, so a replayed batch changes nothing.
"""
