"""Marathon results kept as delimited text that loses nothing.

Each year is a folder of headerless comma-delimited files. Plain CSV can't tell
a missing value from an empty one, and reads values with line breaks only in
one piece. So a missing value is written as ``\\N``, and text escapes
backslashes and line breaks; then every line is a row, and large files are
split among tasks. A view over the files turns the escapes back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.sources.schemas import MARATHON_RESULTS
from paceline.sources.tables import add_partitions, ddl_columns, drop_table, quote_ident

#: What stands after a backslash for each escaped character. The backslash comes first when writing, last when reading.
ESCAPES = {"\\": "s", "\n": "n", "\r": "r"}
OPTIONS = {
    "header": "false", "nullValue": "\\N", "emptyValue": '""', "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _text_columns(schema: T.StructType) -> set[str]:
    return {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}


def write_text_years(r: DataFrame, folder: str) -> dict[int, str]:
    """Write results as text, one folder for each year, named by the year alone.

    Returns the folders by year. Each year is written by a job of its own,
    which reads only that year where ``r`` is partitioned by it. Writing again
    replaces the years that ``r`` has.
    """
    texts = _text_columns(r.schema)

    def escaped(name: str):
        column = F.col(quote_ident(name))
        if name in texts:
            for character, letter in ESCAPES.items():
                column = F.replace(column, F.lit(character), F.lit(f"\\{letter}"))
        return column.alias(name)

    years = sorted(row["year"] for row in r.select("year").distinct().collect())  # bounded by the calendar
    folders = {year: f"{folder.rstrip('/')}/{year}" for year in years}
    for year, path in folders.items():
        r.where(F.col("year") == year).select(*[escaped(c) for c in r.columns if c != "year"]).write.mode("overwrite").options(**OPTIONS).csv(path)
    return folders


def declare_text_table(spark: SparkSession, name: str, folder: str, years: dict[int, str], schema: T.StructType = MARATHON_RESULTS) -> DataFrame:
    """Declare ``name`` over folders that ``write_text_years`` wrote, with ``year`` as its partition.

    ``<name>_files`` is the table over the files, and ``name`` a view that
    gives every value back as it was. A filter on ``year`` reads that folder
    alone. Declaring the table again replaces it; the files stay.
    """
    files, texts = f"{name}_files", _text_columns(schema)
    options = {**OPTIONS, "emptyValue": ""}
    drop_table(spark, files)
    listed = ", ".join("'{}' '{}'".format(k, v.replace("\\", "\\\\")) for k, v in options.items())
    spark.sql(f"CREATE TABLE {quote_ident(files)} ({ddl_columns(schema)}) USING csv OPTIONS ({listed}) PARTITIONED BY (year) LOCATION '{folder}'")
    add_partitions(spark, files, "year", years)

    def plain(column: str) -> str:
        text = quote_ident(column)
        if column not in texts:
            return text
        for character, letter in reversed(ESCAPES.items()):
            text = f"replace({text}, chr(92) || '{letter}', chr({ord(character)}))"
        return f"{text} AS {quote_ident(column)}"

    spark.sql(f"CREATE OR REPLACE VIEW {quote_ident(name)} AS SELECT {', '.join(plain(f.name) for f in schema.fields)} FROM {quote_ident(files)}")
    return spark.table(name)
