"""Structured Streaming jobs.

Each job is a streaming query over a topic (Kafka on a cluster, or a landed
Parquet copy read as a file stream) with a checkpoint, so a stopped or failed
job resumes where it left off. Output written from ``foreachBatch`` is
committed once per micro-batch id: a marker is written after the batch's
data, and a retried batch whose marker exists is skipped, so a restart
neither loses nor repeats output.
"""

from changeflow.streaming.sinks import latest_rows, write_batch_once

__all__ = ["latest_rows", "write_batch_once"]
