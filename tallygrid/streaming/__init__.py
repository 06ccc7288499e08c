"""Streaming jobs that incrementally update stored tables as reports and files arrive.

Each run processes the files added to an input table's folder since the previous run and then exits.
Rerun a job with the same `out_dir` to resume from its checkpoint, including after an interruption.

Corrections arrive weeks late and must not be dropped, so a watermark could never evict streaming state.
State is stored in Parquet tables instead, and each micro-batch rewrites only the weekly partitions it
affects. All merges are idempotent, so a micro-batch that Spark replays after an interruption causes
neither data loss nor duplicates.
"""
