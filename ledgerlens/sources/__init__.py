"""Readers for the raw export and the stored warehouse tables, and sinks."""
