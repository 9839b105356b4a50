"""From fetched HTML results pages to the typed, year-partitioned results table.

Plan, per the crawl's rules:

1. Fetch choice on metadata only: per (year, page_no) the fetch with the
   latest ``fetched_at`` (ties: larger ``page_id``). Only four small columns
   are read for this, never the bodies.
2. Page checks as native string tests: a ``table`` of class
   ``tablegrid_table``, the ``tr_header`` marker and a closing ``</html>``.
3. Cell extraction of usable pages on the executors (``html_table_rows``),
   where the pages already are - bodies are never shuffled.
4. Blank-row removal, 4-row stitching and typing as native expressions;
   the compact records are then semi-joined to the chosen fetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.text import _WS, unicode_strip
from paceline.operators.relational import latest_per_key
from paceline.sources.html_pages import html_table_rows
from paceline.sources.schemas import MARATHON_COLUMNS, RAW_RECORD_CELLS

PAGE_SIZE = 25

# A table element whose class attribute lists tablegrid_table (tag and
# attribute names case-insensitive, the class value case-sensitive).
_TABLE_CLASS = (
    r"<(?i:table)(?=[\s>/])[^>]*?[\s\"'](?i:class)\s*=\s*"
    r"(?:\"(?:[^\"]*\s)?tablegrid_table(?:\s[^\"]*)?\"|'(?:[^']*\s)?tablegrid_table(?:\s[^']*)?'"
    r"|tablegrid_table(?=[\s/>]))"
)
_ENDS_HTML = rf"(?U)</html>{_WS}*\z"


# Comments, scripts and styles up to their end, or the page's if that is missing.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"


def has_results_table(body: Column) -> Column:
    """Whether a results table stands in the page itself, not only in a comment, script or style."""
    return body.rlike(_TABLE_CLASS) & F.regexp_replace(body, _HIDDEN, " ").rlike(_TABLE_CLASS)


def page_status(pages: DataFrame) -> DataFrame:
    """Label every fetch missing / empty / last / ok, first that applies."""
    body = F.col("body")
    status = (
        F.when(~has_results_table(body), "missing")
        .when(~body.contains("tr_header"), "empty")
        .when(~body.contains("Next 25 Records"), "last")
        .otherwise("ok")
    )
    return pages.select("page_id", "year", "page_no", "fetched_at", status.alias("status"))


def latest_fetches(pages: DataFrame, keys=("year", "page_no")) -> DataFrame:
    """Chosen fetch per page: (keys..., fetched_at, page_id)."""
    meta = pages.select(*keys, "fetched_at", "page_id")
    return latest_per_key(meta, list(keys), ["fetched_at", "page_id"], [])


def page_problem(body: Column) -> Column:
    """Why a page body cannot be used (NULL when it can)."""
    return (
        F.when(~has_results_table(body), "missing")
        .when(~body.contains("tr_header"), "empty")
        .when(~body.rlike(_ENDS_HTML), "truncated")
    )


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """page_id and reason of every fetch that contributes no records."""
    chosen = latest_fetches(pages).select("page_id", F.lit(True).alias("_chosen"))
    checked = pages.select("page_id", "year", "page_no", "fetched_at", page_problem(F.col("body")).alias("_p"))
    joined = checked.join(chosen, "page_id", "left")
    reason = F.when(F.col("_chosen").isNull(), "superseded").otherwise(F.col("_p"))
    return joined.select("page_id", "year", "page_no", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def drop_blank_rows(rows: Column) -> Column:
    """Drop rows with no cells, or with 1 to 3 cells that are all empty."""
    def blank(r):
        n = F.size(r)
        all_empty = ~F.exists(r, lambda c: c != F.lit(""))
        return (n == 0) | ((n <= 3) & all_empty)

    return F.filter(rows, lambda r: ~blank(r))


def stitch_records(rows: Column) -> Column:
    """Each run of 4 rows gives row 0 followed by row 1 without its first cell."""
    n = F.size(rows)
    runs = F.floor(n / 4).cast("int")
    return F.when(
        runs > 0,
        F.transform(
            F.sequence(F.lit(0), runs - 1),
            lambda i: F.concat(F.get(rows, i * 4), F.slice(F.get(rows, i * 4 + 1), 2, F.size(F.get(rows, i * 4 + 1)))),
        ),
    ).otherwise(F.array().cast("array<array<string>>"))


def raw_records(pages: DataFrame, chosen_only: bool = True) -> DataFrame:
    """One row per stitched record: year, page_no, record_no (from 1), page_id, cells."""
    usable = pages.where(page_problem(F.col("body")).isNull()).select("page_id", "year", "page_no", "body")
    extracted = (
        html_table_rows(usable)
        .select("page_id", "year", "page_no", drop_blank_rows(F.col("rows")).alias("_rows"))
        .select("page_id", "year", "page_no", stitch_records(F.col("_rows")).alias("_recs"))
    )
    # posexplode_outer plus a null filter: a plain posexplode would make the
    # optimizer infer a size filter that recomputes the stitching per page.
    records = (
        extracted.select("page_id", "year", "page_no", F.posexplode_outer("_recs").alias("_pos", "cells"))
        .where(F.col("cells").isNotNull())
        .select("page_id", "year", "page_no", (F.col("_pos") + 1).alias("record_no"), "cells")
    )
    if not chosen_only:
        return records
    chosen = latest_fetches(pages).select("page_id")
    return records.join(chosen, "page_id", "left_semi")


def name_cells(records: DataFrame, names=RAW_RECORD_CELLS, keep=()) -> DataFrame:
    """Positional cells -> named text columns; missing tail cells are NULL, extras dropped."""
    return records.select(
        *keep, "year", "page_no", "record_no", *[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)]
    )


def conform_results(named: DataFrame, page_size: int = PAGE_SIZE, keep=()) -> DataFrame:
    """Named raw cells -> the 23 typed result columns plus year.

    ``Name`` is ``Last, First``: lname is the text before the first comma
    (all of it when there is none) and fname the stripped rest, or NULL.
    Citizenship, disability group and projected time are dropped.
    """
    name = F.col("Name")
    comma = F.instr(name, ",")
    lname = F.when(comma > 0, F.substring_index(name, ",", 1)).otherwise(name)
    fname = F.when(comma > 0, unicode_strip(F.expr("substring(Name, instr(Name, ',') + 1)")))
    out = named.select(
        *keep,
        (F.col("page_no") * page_size + F.col("record_no")).cast("int").alias("rowid"),
        F.col("Bib").alias("bib"),
        lname.alias("lname"),
        fname.alias("fname"),
        F.col("Age").try_cast("smallint").alias("age"),
        F.col("M_F").alias("gender"),
        F.col("City").alias("city"),
        F.col("State").alias("state"),
        F.col("Country").alias("country"),
        F.col("5K").alias("time_5k"),
        F.col("10K").alias("time_10k"),
        F.col("15K").alias("time_15k"),
        F.col("20K").alias("time_20k"),
        F.col("Half").alias("time_half"),
        F.col("25K").alias("time_25k"),
        F.col("30K").alias("time_30k"),
        F.col("35K").alias("time_35k"),
        F.col("40K").alias("time_40k"),
        F.col("Pace").alias("time_pace"),
        F.col("Official_Time").alias("time_total"),
        F.col("Overall").try_cast("int").alias("place_overall"),
        F.col("Gender").try_cast("int").alias("place_gender"),
        F.col("Division").try_cast("int").alias("place_division"),
        F.col("year").cast("int").alias("year"),
    )
    return out.select(*keep, *MARATHON_COLUMNS)


def pages_to_results(pages: DataFrame) -> DataFrame:
    """The typed results table from fetched pages (latest usable fetch per page)."""
    return conform_results(name_cells(raw_records(pages)))


def raw_record_table(pages: DataFrame) -> DataFrame:
    """The 24 raw cells of every stitched record with year, page_no, record_no."""
    return name_cells(raw_records(pages))


def replace_years(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Existing rows of years without fresh rows, plus every fresh row.

    The set of fresh years is bounded by the calendar (one row per year), so
    it is broadcast for the anti-join.
    """
    years = fresh.select("year").distinct()
    kept = existing.join(F.broadcast(years), "year", "left_anti")
    return kept.select(*MARATHON_COLUMNS).unionByName(fresh.select(*MARATHON_COLUMNS))
