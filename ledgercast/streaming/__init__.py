"""Streaming jobs that incrementally update cleaned lines, reports and features as revenue lines arrive.

Lines may be posted more than a year late and must still be included, so no stream uses a watermark.
"""
