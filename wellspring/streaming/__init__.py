"""Structured Streaming jobs over the status report stream.

Every job deduplicates resent reports with a watermark-bounded state and
writes through ``foreachBatch`` into tables whose writes are idempotent per
micro-batch id, so a restart from the checkpoint neither loses nor repeats a
report.
"""
