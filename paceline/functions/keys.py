"""Derived keys and lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def runner_key() -> Column:
    """fname, a space, lname, ``year - age``, city, state, country - no separators.

    NULL when any part is NULL; the empty string is an ordinary value.
    """
    return F.concat(
        F.col("fname"),
        F.lit(" "),
        F.col("lname"),
        (F.col("year") - F.col("age")).cast("string"),
        F.col("city"),
        F.col("state"),
        F.col("country"),
    )


def field_value(fields, name: str) -> Column:
    """Value of the last ``struct<name, value>`` whose name equals ``name``; NULL if none."""
    f = F.col(fields) if isinstance(fields, str) else fields
    return F.try_element_at(F.filter(f, lambda x: x["name"] == F.lit(name)), F.lit(-1))["value"]
