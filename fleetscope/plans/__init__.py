"""Runnable jobs: read the datasets from a location and run one report.

Each job takes ``(spark, location)`` plus the report's parameters with their
defaults, reads only the datasets the report needs (with their declared
schemas), and returns the report as a lazy DataFrame. Jobs that write (loads,
layouts, refreshes, streams) put their output under the session's checkpoint
folder unless told where.
"""
