"""Storage layer for job output: tables, key sequences, table definitions and catalog entries."""

from rollbook.store.tables import Change, Store

__all__ = ["Change", "Store"]
