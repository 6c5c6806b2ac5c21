"""Named Parquet tables, with utilities to load, merge and export them."""

from tallyhouse.warehouse.store import Warehouse

__all__ = ["Warehouse"]
