"""Warehouse tables: plain Parquet folders under one root, with atomic multi-table commits."""

from meterhouse.warehouse.store import Change, Warehouse
from meterhouse.warehouse.tables import LEDGER, RAW, Table

__all__ = ["LEDGER", "RAW", "Change", "Table", "Warehouse"]
