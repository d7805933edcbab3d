"""Structured Streaming jobs over the Parquet files of a source table.

Each job processes all available files, stops, and returns its stored result. Rerun it with the same ``output_dir`` to
resume from the checkpoint with exactly-once semantics, whether it finished or failed. No watermarks are used, so late
data is never dropped. ``max_files_per_batch`` limits the size of a micro-batch.
"""
