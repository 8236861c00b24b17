"""Incremental versions of the jobs, run as Structured Streaming queries over the landing directories.

Results are independent of batch boundaries, arrival order and restarts, and late data is never dropped.
"""
