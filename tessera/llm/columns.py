"""Column names that meet no other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until ``docs`` has no such column in any case of letters."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def own_columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, dots in their names included."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns]
