"""Streaming jobs that incrementally update tables as input files arrive.

Each job processes all available input and returns its table, or runs continuously if ``poll_seconds`` is set.
When restarted with the same ``out_dir``, it resumes from its checkpoint. Events can reach the store
months late and must still be counted, so no job drops late data.
"""
