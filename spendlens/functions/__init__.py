"""Column expressions used across the reports (all JVM-side built-ins)."""

from spendlens.functions import columns

__all__ = ["columns"]
