"""Structured Streaming jobs that incrementally update stored tables.

Each job processes all available input, stops and returns its table. Rerunning it with the same
``output`` directory, on a schedule or after a failure, resumes from the checkpoint.
Each stream needs its own directory. ``files_per_batch`` limits the number of input files per
micro-batch.
"""
