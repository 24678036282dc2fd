"""Structured Streaming jobs that incrementally update the lake's tables as input files arrive.

Every job can be restarted without losing or duplicating rows: Spark's checkpoint replays an
interrupted micro-batch with the same batch ID and files, and each batch idempotently overwrites
its own part of a table. No job uses a watermark, so late data is never dropped.
"""
