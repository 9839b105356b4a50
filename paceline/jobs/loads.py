"""Jobs that declare catalog tables over stored files."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from paceline.session import checkpoint_root
from paceline.sources.schemas import MARATHON_RESULTS, SURVEY_RESPONSES
from paceline.sources.sinks import write_partitioned
from paceline.sources.tables import create_partitioned_table, drop_table, recover_partitions, table_path
from paceline.sources.text_tables import declare_text_table, write_text_years


def load_marathon_results(spark, source: str, table_dir: str, name: str = "marathon_results"):
    """Write the results partitioned by year, then (re)declare the table over them.

    Dropping and re-declaring is idempotent, one partition is attached per
    year folder, and a rerun rewrites the same folders with the same rows.
    """
    rows = spark.read.schema(MARATHON_RESULTS).parquet(source)
    write_partitioned(rows, table_dir, "year", replace_only_written=False)
    drop_table(spark, name)
    create_partitioned_table(spark, name, MARATHON_RESULTS, table_dir, by="year")
    recover_partitions(spark, name)
    return spark.table(name)


def _copy_folder(spark, source: str, name: str) -> str:
    """One folder for each source, so that loading it again replaces the copy."""
    return f"{checkpoint_root(spark)}/paceline/tables/{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def marathon_text_table(spark, root):
    """The results kept as comma-delimited text, a folder for each year, and declared as one table."""
    source = table_path(root, "marathon_results")
    folder = _copy_folder(spark, source, "marathon_text")
    years = write_text_years(spark.read.schema(MARATHON_RESULTS).parquet(source), folder)
    return declare_text_table(spark, "paceline_marathon_text", folder, years)


def marathon_results_load(spark, root):
    """The results table declared as a year-partitioned catalog table."""
    source = table_path(root, "marathon_results")
    folder = _copy_folder(spark, source, "marathon_results")
    return load_marathon_results(spark, source, folder, name="paceline_marathon_results")


def load_survey_table(spark, source: str, name: str = "survey_responses", preview: int = 0):
    """Drop, then declare if absent, a fixed-schema table over the stored responses."""
    drop_table(spark, name)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SURVEY_RESPONSES.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({cols}) USING parquet OPTIONS (path '{source}')")
    table = spark.table(name)
    if preview:
        table.show(preview, truncate=False)
    return table


def survey_table_load(spark, root):
    """The survey responses declared as a fixed all-text catalog table."""
    return load_survey_table(spark, table_path(root, "survey_responses"), name="paceline_survey_responses")


def survey_stat_csv(spark, path: str):
    """The cleaned export as CSV with a header, types inferred from the data."""
    t = spark.read.csv(path, header=True, inferSchema=True)
    return t.select("response_id", *[F.col(c) for c in t.columns if c != "response_id"])

