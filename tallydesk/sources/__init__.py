"""Data sources and sinks: stored tables, raw API pages and published output."""
