"""Streaming tables that are updated incrementally as rows arrive.

Rows can arrive days or months late and must not be dropped, so no stream uses a watermark. Each stream
stores its state in published tables, in a form that is independent of arrival order.
"""
