"""Data sources and sinks: tables, topics, the transaction store and scratch storage."""
