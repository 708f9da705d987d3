"""Batch jobs that write tables and exports. All are safe to rerun, even after an interruption."""
