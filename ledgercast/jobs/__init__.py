"""Scheduled jobs. Each takes folder locations, publishes only complete outputs, and is safe to rerun."""
