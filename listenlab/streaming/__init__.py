"""Structured Streaming jobs: continuous ingest and live dashboard tables.

Every job reads its source as a file stream with an explicit schema and keeps a checkpoint,
so a restart resumes from the last committed batch without loss or double counting. Ingested
rows are merged by key (`sinks.merging`), quarantined episodes go through Spark's exactly-once file
sink, and aggregated outputs are written per micro-batch by `sinks.write_batch_once`, which skips a
batch that is already committed.
"""
