"""Structured Streaming jobs that incrementally update stored tables from input feeds.

Feeds have at-least-once delivery, and records can arrive out of order or months late. Late data is
never dropped, so no job uses a watermark. Results are independent of arrival order, batch size
and restarts.
"""
