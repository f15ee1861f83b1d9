"""Structured Streaming jobs that incrementally update tables as files arrive.

Each ``start_*`` function starts a job and returns its query. With an ``interval`` it runs until stopped; without one it
processes the available data and terminates. The matching ``stream_*`` function processes the backlog in a data
directory and returns the result. Restarted with the same output directory, a job resumes where it stopped without
losing or duplicating rows.

No job sets a watermark, because a return may be reported weeks late and must still be counted.
"""
