"""Structured Streaming jobs that incrementally update stored tables as input arrives.

Rerunning a job with the same ``output_dir`` resumes it from its checkpoint. None of the jobs uses a
watermark, because late data must never be dropped.
"""
