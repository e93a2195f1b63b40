"""Schema checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """A frame lacks columns a job needs."""


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise listing every required column it
    lacks (in the order given)."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
    return df
