"""Tables that are updated incrementally as fix files arrive.

Tag data can arrive days or months late and no fix may be dropped, so Spark cannot use a watermark to expire
streaming state. State is kept in a table instead: each micro-batch is upserted into the live tracks, and each view
then recomputes only the days, nights or track segments affected by the changed fixes. Batch IDs also serve as
table versions, so a batch that is replayed after a restart is applied exactly once.
"""
