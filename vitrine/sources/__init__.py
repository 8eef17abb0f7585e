"""Readers of the captured tables, each with a declared schema."""

from vitrine.sources.tables import read_table

__all__ = ["read_table"]
