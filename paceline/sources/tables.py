"""Reading the stored tables and declaring catalog tables over files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.sources.schemas import MARATHON_COLUMNS, MARATHON_RESULTS, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored Parquet table under ``root`` with its explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ddl_columns(schema) -> str:
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def drop_table(spark: SparkSession, name: str) -> None:
    """Idempotent drop of a catalog table before re-creation.

    ``DROP TABLE`` would also drop a temporary view of the same name, so a
    name held by a temporary view is refused instead.
    """
    if any(t.isTemporary and t.name == name for t in spark.catalog.listTables()):
        raise ValueError(f"{name!r} names a temporary view; choose another table name")
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(name)}")


def create_partitioned_table(
    spark: SparkSession, name: str, schema, path: str, by: str = "year", fmt: str = "parquet"
) -> DataFrame:
    """Declare a typed table over ``path`` partitioned by ``by`` and return its scan.

    The partition column is the last column of ``schema``. Partitions are
    attached with ``add_partitions`` (or discovered with ``recover_partitions``).
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_ident(name)} ({ddl_columns(schema)}) "
        f"USING {fmt} PARTITIONED BY ({quote_ident(by)}) LOCATION '{path}'"
    )
    return spark.table(name)


def add_partitions(spark: SparkSession, name: str, by: str, locations: dict) -> None:
    """Attach directories as partitions: ``{2015: '/data/2015', ...}``."""
    for value, location in sorted(locations.items()):
        spark.sql(
            f"ALTER TABLE {quote_ident(name)} ADD IF NOT EXISTS "
            f"PARTITION ({quote_ident(by)}={int(value)}) LOCATION '{location}'"
        )


def recover_partitions(spark: SparkSession, name: str) -> None:
    spark.catalog.recoverPartitions(name)


def create_csv_table(spark: SparkSession, name: str, schema, path: str, header: bool = True) -> DataFrame:
    """Declare, if absent, a table over a CSV file with a fixed schema."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_ident(name)} ({ddl_columns(schema)}) USING CSV "
        f"OPTIONS (path '{path}', header '{str(header).lower()}')"
    )
    return spark.table(name)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header and types inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def _results_csv_columns() -> list[str]:
    """SQL for the columns of the results, with an empty home town where CSV has none."""
    return [f"coalesce({c}, '') AS {c}" if c in ("city", "state", "country") else c for c in MARATHON_COLUMNS]


def read_results_csv(spark: SparkSession, path: str, partitioned: bool = True) -> DataFrame:
    """Headerless comma-delimited marathon results with the fixed schema.

    CSV cannot tell an empty field from a missing one and Spark reads both as
    NULL; a home town is never missing in the table, only empty (runners from
    abroad have no state), so ``city``, ``state`` and ``country`` read as ''.
    ``year`` comes from ``year=`` folders when ``partitioned``, else from the
    last field of each line.
    """
    # With year= folders Spark fills the partition column named in the schema.
    return spark.read.schema(MARATHON_RESULTS).csv(path, header=False).selectExpr(*_results_csv_columns())


def create_results_csv_table(spark: SparkSession, name: str, path: str, years: dict[int, str]) -> DataFrame:
    """Declare marathon results over folders of headerless CSV files, one for each year.

    ``<name>_files`` is the table over the files and ``name`` a view of it in
    which empty home towns are '' (see ``read_results_csv``). A filter on
    ``year`` reads that year's folder alone. Call it again to attach more years.
    """
    files = f"{name}_files"
    create_partitioned_table(spark, files, MARATHON_RESULTS, path, fmt="csv")
    add_partitions(spark, files, "year", years)
    spark.sql(f"CREATE OR REPLACE VIEW {quote_ident(name)} AS SELECT {', '.join(_results_csv_columns())} FROM {quote_ident(files)}")
    return spark.table(name)
