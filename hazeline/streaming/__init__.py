"""Structured Streaming jobs.

Corrections can arrive weeks late and must all be applied, so no job sets a watermark. Small running
aggregates are kept in Spark's state store. State that grows with the readings is kept in
date-partitioned tables: each micro-batch appends to them and rewrites only partitions whose rows change.
"""
