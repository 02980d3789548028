"""Structured Streaming jobs that incrementally update tables from the source folders.

Rows may be duplicated or arrive arbitrarily late, so a watermark cannot safely drop any of them. Unbounded state
is therefore kept in Parquet tables rather than in the state store. Each job processes the available data and returns
its table, or keeps running if its ``TriggerConfig`` has an interval. Give each job its own ``output`` folder.
"""
