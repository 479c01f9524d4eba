"""Structured Streaming jobs over landing folders of pulls and responses.

Every job writes through ``foreachBatch`` with idempotent steps, so a
micro-batch replayed after a failure changes nothing (but load times), and a
checkpoint lets a restarted query resume after the last committed batch.
Sources are file streams with fixed schemas; a landed file is never split
across micro-batches, so a pull or response landed as one file is applied
whole.
"""
