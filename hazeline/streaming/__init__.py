"""Structured Streaming jobs that incrementally update tables from incoming feeds.

Files arrive days late and device clocks run ahead, so any watermark would drop valid rows.
Jobs whose state grows over time therefore keep it in their output table instead of the executors'
state stores. Each micro-batch reads only the partitions it affects.
"""
