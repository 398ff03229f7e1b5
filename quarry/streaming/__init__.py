"""Structured Streaming versions of the loads.

Each stream reads newly arrived parquet files, hands every micro-batch to ``foreachBatch``
and merges it into committed table versions.  A batch id is committed together with the
tables it produced, so a batch that runs again after a failure is recognised and skipped:
a restart neither loses nor repeats a file's effect.
"""
