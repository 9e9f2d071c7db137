"""Structured Streaming jobs that consume the event log.

Events may arrive arbitrarily late, so there are no watermarks. Per-transfer state is kept in Spark's
RocksDB state store, so a micro-batch touches only the transfers it contains, regardless of the size of the history.
Micro-batch ``n`` writes version ``n + 1`` of each table, so replaying a batch after a restart is idempotent.
"""
