"""Incremental and streaming maintenance of the silver table and its live aggregates."""
