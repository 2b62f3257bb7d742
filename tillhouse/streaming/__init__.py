"""Structured Streaming jobs that incrementally maintain the same results as the batch jobs.

Data may arrive arbitrarily late, so a watermark cannot bound a state store that holds every order. The
jobs keep that state in versioned Parquet tables instead, and each micro-batch writes only its changes.
"""
