"""Structured Streaming jobs that incrementally update stored tables.

An invoice may arrive months after its shipment and must still be processed, so these streams use no
watermark. Jobs that need per-row state keep it in stored tables, where Spark can scan and join it.
Each micro-batch looks up its ids in a few columns of those tables, reads full rows only for the
affected weeks, applies its deltas to the stored aggregates, and writes only the changed rows.
"""
