"""Streaming jobs that incrementally update stored tables from payments and application versions.

Payments can be posted up to a year late and must all be counted, so no query uses a watermark.
Results are independent of micro-batch boundaries and arrival order.
"""
