"""Structured Streaming jobs that keep the line table and KPIs current as export files land."""
