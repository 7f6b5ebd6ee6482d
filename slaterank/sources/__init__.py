"""Data sources and sinks: typed tables, raw CSV feeds, stored tables and scratch tables."""
