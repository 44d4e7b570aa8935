"""Streaming jobs that incrementally update output tables.

Each job processes the files that have arrived since its last run, commits one micro-batch at a time
and returns the current snapshot of its table. Rerun it with the same ``output_dir`` to resume. No
job uses a watermark: late or duplicate rows may arrive at any time, and none is dropped as too late.
"""
