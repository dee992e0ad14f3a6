"""Data sources and sinks: folders, tables, feeds and relational databases."""
