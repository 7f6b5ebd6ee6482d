"""Fault injection helpers for crash recovery tests."""

from slaterank.sources.stored import StoredTable


class Crash(Exception):
    pass


def crash_after_each_write(monkeypatch) -> None:
    """Patch StoredTable to raise Crash after each completed write."""
    original_write = StoredTable._write

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise Crash("stopped by the test")

    monkeypatch.setattr(StoredTable, "_write", write_and_crash)
