"""Structured Streaming versions of the incremental jobs.

Sources are folders that receive Parquet files (a landing zone); each job
reads them with ``readStream`` and keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off. Sinks are written from
``foreachBatch`` in an idempotent way - a micro-batch replayed after a
failure overwrites its own epoch partition or anti-joins against what is
already stored - which gives exactly-once results on top of the
at-least-once batch delivery.
"""
