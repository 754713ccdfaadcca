"""Data sources and sinks: exports, the feed landing zone, the warehouse and scratch storage."""
