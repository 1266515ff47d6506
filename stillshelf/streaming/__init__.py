"""Structured Streaming jobs that keep tables up to date between the weekly runs.

Events from staff devices can arrive arbitrarily late and may be duplicated. A watermark would drop
some of them, so these jobs do not use one. They store history in date-partitioned tables and merge
each micro-batch idempotently, which also makes restarts safe.
"""
