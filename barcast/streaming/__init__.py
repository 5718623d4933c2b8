"""Structured Streaming forms of the jobs.

Every stream keeps its progress in a caller-given checkpoint folder and
writes to an exactly-once sink (Spark's file sink, or ``foreachBatch`` with
per-batch idempotent writes), so a stopped query restarted on the same
checkpoint neither loses nor repeats input. Jobs default to
``trigger(availableNow=True)``: process everything available, then stop.
"""
