"""tidewater: Spark-native batch and streaming jobs for text, keyed records and sensor feeds.

Word and month-label counts, a keyed line join, air-quality threshold alerts, a schemaless
record store (put, batch put, get, count, group-by) and chart series built from stored count
documents, all expressed as DataFrame and Structured Streaming operators.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
