"""Jobs that write tables.

Each job takes the raw tables and a target store, and returns a report. A companion query runs the
job against a scratch store, without modifying the sources, and returns the job's output.
"""
