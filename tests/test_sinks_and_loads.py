import os

from paceline.jobs.loads import load_marathon_results, load_survey_table
from paceline.sources.schemas import SURVEY_RESPONSES
from paceline.sources.sinks import KEY_BUCKETS, read_keyed, upsert_latest, write_csv, write_delimited, write_partitioned
from paceline.sources.tables import read_table, table_path


def test_delimited_and_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", None, "c"), ('say "hi", ok', "x", "")], "a string, b string, c string")
    write_delimited(df.limit(1), f"{scratch}/lines")
    assert [r[0] for r in spark.read.text(f"{scratch}/lines").collect()] == ["a,,c,"]
    write_csv(df, f"{scratch}/csv")
    back = spark.read.csv(f"{scratch}/csv", header=True, escape='"')
    assert back.columns == ["a", "b", "c"]
    assert sorted(r["a"] for r in back.collect()) == ["a", 'say "hi", ok']


def test_dynamic_overwrite_replaces_only_written_years(spark, sf001, scratch):
    r = read_table(spark, sf001, "marathon_results")
    path = f"{scratch}/table"
    write_partitioned(r, path, "year", replace_only_written=False)
    before = spark.read.parquet(path).groupBy("year").count().collect()
    fresh = r.where("year = 2019").limit(3)
    write_partitioned(fresh, path, "year")
    after = {x["year"]: x["count"] for x in spark.read.parquet(path).groupBy("year").count().collect()}
    assert after[2019] == 3
    assert all(after[x["year"]] == x["count"] for x in before if x["year"] != 2019)


def test_partitioned_table_declares_one_partition_per_year(spark, sf001, scratch):
    t = load_marathon_results(spark, table_path(sf001, "marathon_results"), f"{scratch}/mr", name="mr_test")
    parts = [r[0] for r in spark.sql("SHOW PARTITIONS mr_test").collect()]
    assert parts == [f"year={y}" for y in range(2015, 2020)]
    assert t.count() == read_table(spark, sf001, "marathon_results").count()
    plan = t.where("year = 2016")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    first = sorted(map(repr, t.collect()))
    again = load_marathon_results(spark, table_path(sf001, "marathon_results"), f"{scratch}/mr", name="mr_test")
    assert sorted(map(repr, again.collect())) == first


def test_survey_table_is_recreated_with_text_columns(spark, odd):
    t = load_survey_table(spark, table_path(odd, "survey_responses"), name="survey_test")
    assert t.schema == SURVEY_RESPONSES
    assert t.select("gender").count() == t.count()  # names resolve without regard to case
    assert load_survey_table(spark, table_path(odd, "survey_responses"), name="survey_test").count() == t.count()


def test_upsert_keeps_latest_and_is_idempotent(spark, odd, scratch):
    s = read_table(spark, odd, "survey_responses")
    table = os.path.join(scratch, "latest")
    # A merge replaces files, so what the first one gave is read before the second.
    first = upsert_latest(spark, table, s, ["response_id"], ["submitted_at"]).checkpoint()
    second = upsert_latest(spark, table, s, ["response_id"], ["submitted_at"])
    assert first.count() == s.select("response_id").distinct().count()
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0
    assert read_keyed(spark, table).count() == first.count() == second.count()


def test_a_merge_leaves_other_buckets_alone(spark, scratch):
    table = f"{scratch}/keyed"
    files = lambda: set(read_keyed(spark, table).inputFiles())
    assert upsert_latest(spark, table, spark.range(0).selectExpr("id", "1 AS at"), ["id"], ["at"]).count() == 0
    assert read_keyed(spark, table) is None
    upsert_latest(spark, table, spark.range(1000).selectExpr("id", "1 AS at", "'old' AS what"), ["id"], ["at"])
    before = files()
    upsert_latest(spark, table, spark.createDataFrame([(7, 2, "new"), (8, 0, "late"), (5000, 0, "more")], "id long, at int, what string"), ["id"], ["at"])
    assert len({os.path.dirname(f) for f in before}) == KEY_BUCKETS
    assert len({os.path.dirname(f) for f in before - files()}) <= 3
    got = {r["id"]: r["what"] for r in read_keyed(spark, table).collect()}
    assert got == {i: "old" for i in range(1000)} | {7: "new", 5000: "more"}


def test_drop_table_refuses_a_temporary_view(spark):
    import pytest

    from paceline.sources.tables import drop_table

    spark.range(1).createOrReplaceTempView("paceline_view_test")
    with pytest.raises(ValueError, match="temporary view"):
        drop_table(spark, "paceline_view_test")
    assert spark.table("paceline_view_test").count() == 1


def test_csv_survey_tables(spark, odd, scratch):
    from paceline.jobs.loads import survey_stat_csv
    from paceline.sources.schemas import SURVEY_STAT
    from paceline.sources.tables import create_csv_table, drop_table

    t = read_table(spark, odd, "survey_stat")
    write_csv(t, f"{scratch}/stat")
    drop_table(spark, "stat_csv_test")
    fixed = create_csv_table(spark, "stat_csv_test", SURVEY_STAT, f"{scratch}/stat")
    assert fixed.schema == SURVEY_STAT and fixed.count() == t.count()
    inferred = survey_stat_csv(spark, f"{scratch}/stat")
    assert dict(inferred.dtypes)["response_id"] in ("int", "bigint")
    assert all(dict(inferred.dtypes)[c] == "string" for c in inferred.columns[1:])
    assert inferred.count() == t.count()
