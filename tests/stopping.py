"""Fault injection for simulating a job failure between table writes."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from laneledger.sources.warehouse import StoredTable


@contextmanager
def stopped_at(table_name, after_writing=False, label=None):
    """Inject a failure before or after a write to the named table and assert the block raises."""
    original_write = StoredTable._write

    def write_or_fail(table, df, kind, write_label):
        if not table.path.endswith(f"warehouse/{table_name}") or label not in (
            None,
            write_label,
        ):
            return original_write(table, df, kind, write_label)
        if after_writing:
            original_write(table, df, kind, write_label)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", write_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
