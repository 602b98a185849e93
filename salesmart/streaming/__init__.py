"""Structured Streaming forms of the load and validation jobs.

Two streams are supported: raw sales lines (already loaded elsewhere) and
landing files. Both use ``foreachBatch`` with idempotent, keyed writes, so a
micro-batch replayed after a failure leaves the tables as one clean run would;
the checkpoint records which input has been taken. Deduplication state is the
staging table itself and never expires, so no watermark is used.
"""
