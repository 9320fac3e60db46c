"""Streaming queries that update the `live` tables as event files and API pages arrive.

Events can arrive arbitrarily late and must not be dropped, so a watermark could never evict state from
Spark's state store. These queries keep their state in tables organized by day instead: a micro-batch
reads and rewrites only the affected days. For keyed tables it writes only its own rows, which are
merged with existing rows on read and compacted every few batches.
"""
