"""Structured Streaming jobs that incrementally update stored results as files arrive in the input directory.

Each ``stream_*`` job processes the available files and returns its stored result, or keeps running if its
``StreamConfig`` sets a trigger interval. Restarted with the same ``output_dir``, it resumes from its checkpoint.
The matching ``read_live_*`` function reads that result from any other session, even while the job is running.

None of the jobs uses a watermark. Events arrive days late and some are future-dated, so a watermark would drop
valid rows. Instead, every result is built from sums and maxima, which are independent of arrival order.
"""
