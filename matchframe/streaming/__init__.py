"""Streaming jobs that incrementally process new files in an input table.

Each job processes all data that has arrived since its last run and then returns its table, so it can
be scheduled as often as needed. Tables and `checkpoint` are stored together in `output_dir`. Late data
is never dropped, so there are no watermarks. Except for the trained weights, results are independent
of arrival order, batch sizes and restarts.
"""
