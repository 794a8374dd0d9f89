"""Structured Streaming jobs whose results are independent of micro-batch boundaries, retries and restarts.

Rows are expected in ``visible_at`` order. That column is the event time; the wall clock is never used.
"""
