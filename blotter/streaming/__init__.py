"""Structured Streaming jobs over export lines that arrive as Parquet files of
(file_name, line_no, line) rows: incremental conforming ingest and running place counts.

Both keep their progress in a checkpoint folder and write each micro-batch to its own
``batch_id=N`` partition, replacing it if the batch is replayed, so a stop and restart at
any point neither loses nor repeats rows.
"""
