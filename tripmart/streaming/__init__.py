"""Structured Streaming jobs that consume files delivered to an inbox directory.

Records can arrive months late and must still be counted, so no job uses a watermark. Low-cardinality
aggregations use Spark's state store. Per-trip state is kept in a partitioned table instead, where a
micro-batch touches only its own partitions. All sinks are idempotent, so batches can be replayed.
"""
