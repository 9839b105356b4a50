"""Parsing fetched pages on the executors, one at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_pages(pages: DataFrame, added: list[T.StructField], parse: Callable[[str | None], dict]) -> DataFrame:
    """Replace ``body`` by the ``added`` fields that ``parse(body)`` returns.

    Spark hands pages to a plain Python function a few at a time. An Arrow
    batch would hold thousands of them, so a worker's memory would grow with
    their text. The function is declared nondeterministic so that the optimizer
    neither repeats it nor moves filters on its output below it: each page is
    parsed exactly once, where the plan places it.
    """
    kept = [c for c in pages.columns if c != "body"]
    parsed = F.udf(parse, T.StructType(added), useArrow=False).asNondeterministic()
    return pages.select(*kept, parsed("body").alias("_page")).select(*kept, "_page.*")
