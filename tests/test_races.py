import pytest
from pyspark.sql import functions as F

from paceline.plans import races, races_sql
from paceline.sources.schemas import MARATHON_RESULTS
from paceline.sources.tables import read_table
from tests.oracle import assert_matches, duck

CASES = [
    ("runners_by_age_group", races.runners_by_age_group, races_sql.RUNNERS_BY_AGE_GROUP_SQL),
    ("pace_by_age_group", races.pace_by_age_group, races_sql.PACE_BY_AGE_GROUP_SQL),
    ("finish_by_place_band", races.finish_by_place_band, races_sql.FINISH_BY_PLACE_BAND_SQL),
    ("finish_by_year_gender", races.finish_by_year_gender, races_sql.FINISH_BY_YEAR_GENDER_SQL),
    ("finish_by_top_country", races.finish_by_top_country, races_sql.FINISH_BY_TOP_COUNTRY_SQL),
    ("loyal_runners", races.loyal_runners, races_sql.LOYAL_RUNNERS_SQL),
    ("loyal_runner_years", races.loyal_runner_years, races_sql.LOYAL_RUNNER_YEARS_SQL),
    ("top_runner_paces", races.top_runner_paces, races_sql.TOP_RUNNER_PACES_SQL),
    ("winner_pace_profile", races.winner_pace_profile, races_sql.WINNER_PACE_PROFILE_SQL),
    ("runner_pace_profile", races.runner_pace_profile, races_sql.RUNNER_PACE_PROFILE_SQL),
    ("runner_pace_by_year", races.runner_pace_by_year, races_sql.RUNNER_PACE_BY_YEAR_SQL),
    ("age_distribution_by_gender", races.age_distribution_by_gender, races_sql.AGE_DISTRIBUTION_BY_GENDER_SQL),
    ("finish_by_age_group", races.finish_by_age_group, races_sql.FINISH_BY_AGE_GROUP_SQL),
    ("country_distribution", races.country_distribution, races_sql.COUNTRY_DISTRIBUTION_SQL),
    ("pace_distribution", races.pace_distribution, races_sql.PACE_DISTRIBUTION_SQL),
    ("elite_gap", races.elite_gap, races_sql.ELITE_GAP_SQL),
    ("segment_paces", races.segment_paces, races_sql.SEGMENT_PACES_SQL),
    ("runner_participation", races.runner_participation, races_sql.RUNNER_PARTICIPATION_SQL),
    ("positive_split_share", races.positive_split_share, races_sql.POSITIVE_SPLIT_SHARE_SQL),
    ("pace_fade_by_age_group", races.pace_fade_by_age_group, races_sql.PACE_FADE_BY_AGE_GROUP_SQL),
    ("segment_pace_by_gender_year", races.segment_pace_by_gender_year, races_sql.SEGMENT_PACE_BY_GENDER_YEAR_SQL),
    ("home_city_heavy_hitters", races.home_city_heavy_hitters, races_sql.HOME_CITY_HEAVY_HITTERS_SQL),
    ("marathon_results_distinct", races.marathon_results_distinct, races_sql.MARATHON_RESULTS_DISTINCT_SQL),
    ("marathon_results_validation", races.marathon_results_validation, races_sql.MARATHON_RESULTS_VALIDATION_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, which, name, fn, sql):
    root = f"{data_dir}/{which}"
    assert_matches(fn(read_table(spark, root, "marathon_results")), duck(root), sql)


# Result rows built below are made up for the tests.


def _row(**kw):
    base = {f.name: None for f in MARATHON_RESULTS.fields}
    base.update(kw)
    return tuple(base[f.name] for f in MARATHON_RESULTS.fields)


def _df(spark, rows):
    return spark.createDataFrame(rows, MARATHON_RESULTS)


def test_segments_overlap_at_twenty_km_and_keep_null_paces(spark):
    r = _df(spark, [_row(rowid=1, bib="1", year=2019, time_20k="1:00:00", time_half="1:03:18", time_25k="1:16:00",
                         time_15k="-", time_10k="0:30:00")])
    segs = {row["check_point"]: row["pace"] for row in races.segment_paces(r).collect()}
    assert len(segs) == 10
    assert segs[2.1] == pytest.approx(198 / 1.1)
    assert segs[2.5] == pytest.approx(192.0)
    assert segs[1.5] is None and segs[2.0] is None


def test_top_country_cohort_is_strictly_more_than_and_capped(spark):
    rows = []
    i = 0
    for c, n in [("AAA", 150), ("BBB", 151)] + [(f"C{k:02d}", 152 + k) for k in range(11)]:
        for _ in range(n):
            i += 1
            rows.append(_row(rowid=i, bib=str(i), year=2017, country=c, time_total="3:00:00"))
    out = races.finish_by_top_country(_df(spark, rows)).collect()
    got = sorted(r["country"] for r in out)
    assert "AAA" not in got and len(got) == 10
    assert "BBB" not in got  # the eleven larger ones qualify; the largest ten are kept
    assert all(r["avgTime"] == 3.0 for r in out)


def test_loyal_runner_place_cutoff_and_empty_state(spark):
    rows = []
    for y in range(2015, 2020):
        # place of exactly 1000 in one year: only four good years
        rows.append(_row(rowid=y, bib=f"a{y}", year=y, fname="Ann", lname="Lee", age=30 + y - 2015, city="X", state="",
                         country="USA", place_gender=1000 if y == 2017 else 5, time_total="3:00:00"))
        # five good years, empty state
        rows.append(_row(rowid=y, bib=f"b{y}", year=y, fname="Bo", lname="Ng", age=40 + y - 2015, city="Y", state="",
                         country="USA", place_gender=10, time_total="3:30:00"))
    out = races.loyal_runner_years(_df(spark, rows)).collect()
    assert {r["fname"] for r in out} == {"Bo"} and len(out) == 5


def test_pace_profiles_give_eighteen_and_nineteen_rows(spark):
    r = _df(spark, [_row(rowid=1, bib="1", year=2019, fname="Zed", place_overall=1, time_total="2:10:00")])
    assert races.winner_pace_profile(r).count() == 18
    prof = races.runner_pace_profile(r, "Zed").collect()
    assert len(prof) == 19
    assert sum(1 for p in prof if p["fname"] == "Avg") == 9
    assert all(p["pace"] == pytest.approx(7800 / 42.2) for p in prof if p["fname"] == "Avg")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_identity_links_match_brute_force(spark, data_dir, which):
    r = read_table(spark, f"{data_dir}/{which}", "marathon_results")
    got = {(x["year"], x["bib"]): (x["person"], x["members"]) for x in races.runner_identity_links(r).collect()}
    # brute force: union-find over all qualifying pairs of distinct (year, bib) nodes
    nodes = {}
    for x in r.select("year", "bib", "fname", "lname", "country", "age").distinct().collect():
        nodes[(x["year"], x["bib"])] = x
    parent = {k: k for k in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def norm(s):
        return s.strip().casefold()

    blocks = {}
    for k, x in nodes.items():
        if None in (x["fname"], x["lname"], x["country"], x["age"]):
            continue
        blocks.setdefault((norm(x["fname"]), norm(x["lname"]), x["country"]), []).append(k)
    for ks in blocks.values():
        for i, a in enumerate(ks):
            for b in ks[i + 1:]:
                xa, xb = nodes[a], nodes[b]
                if a[0] != b[0] and abs((a[0] - xa["age"]) - (b[0] - xb["age"])) <= 1:
                    parent[find(a)] = find(b)
    comps = {}
    for k in nodes:
        comps.setdefault(find(k), []).append(k)
    want = {}
    for members in comps.values():
        first = min(members, key=lambda k: (k[0], k[1].encode()))
        for k in members:
            want[k] = (f"{first[0]}/{first[1]}", len(members))
    assert got == want
    assert any(m > 1 for _, m in want.values())


def test_approximate_sketches_are_within_bounds(spark, sf001):
    r = read_table(spark, sf001, "marathon_results")
    from paceline.functions.keys import runner_key
    from paceline.functions.times import duration_seconds

    exact = {x["year"]: x["n"] for x in r.groupBy("year").agg(F.countDistinct(runner_key()).alias("n")).collect()}
    for x in races.distinct_runners_approx(r).collect():
        assert abs(x["runners"] - exact[x["year"]]) <= 0.05 * exact[x["year"]]
    totals = {}
    for x in r.select("year", "gender", duration_seconds("time_total").alias("t")).where("t is not null").collect():
        totals.setdefault((x["year"], x["gender"]), []).append(x["t"])
    import math

    for x in races.finish_time_quantiles_approx(r).collect():
        vals = sorted(totals[(x["year"], x["gender"])])
        n = len(vals)
        assert x["n"] == n
        for q, v in ((0.1, x["p10"]), (0.5, x["p50"]), (0.9, x["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, w in enumerate(vals) if w == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_year_filter_prunes_to_one_partition_and_pushes_filters(spark, scratch):
    import os

    path = os.path.join(scratch, "results")
    rows = [_row(rowid=i, bib=str(i), year=2015 + i % 5, place_overall=i, time_total="3:00:00") for i in range(50)]
    _df(spark, rows).write.partitionBy("year").parquet(path)
    r = spark.read.schema(MARATHON_RESULTS).parquet(path)
    plan = races.top_runner_paces(r)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert "PushedFilters: [IsNotNull(place_overall), LessThanOrEqual(place_overall,10)]" in plan
    assert plan.count("FileScan") == 1


def test_year_over_year_matches_brute_force(spark, odd):
    from paceline.functions.times import duration_seconds

    r = read_table(spark, odd, "marathon_results")
    person = {(x["year"], x["bib"]): x["person"] for x in races.runner_identity_links(r).collect()}
    best = {}
    for x in r.select("year", "bib", duration_seconds("time_total").alias("t")).collect():
        k = (person[(x["year"], x["bib"])], x["year"])
        if k not in best:
            best[k] = None
        if x["t"] is not None and (best[k] is None or x["t"] < best[k]):
            best[k] = x["t"]
    want = {}
    by_person = {}
    for (p, y) in best:
        by_person.setdefault(p, []).append(y)
    for p, ys in by_person.items():
        ys.sort()
        for i, y in enumerate(ys):
            prev = ys[i - 1] if i else None
            pb = best[(p, prev)] if prev is not None else None
            b = best[(p, y)]
            want[(p, y)] = (b, prev, pb, None if b is None or pb is None else b - pb)
    got = {(x["person"], x["year"]): (x["best_seconds"], x["prev_year"], x["prev_best_seconds"], x["change_seconds"])
           for x in races.runner_year_over_year(r).collect()}
    assert got == want
    assert any(v[1] is not None for v in want.values())


@pytest.mark.parametrize("partitioned", [True, False])
def test_loyal_runners_survive_a_csv_round_trip(spark, sf001, scratch, partitioned):
    from paceline.sources.tables import read_results_csv

    r = read_table(spark, sf001, "marathon_results").where("city is not null and state is not null and country is not null")
    out = f"{scratch}/csv"
    writer = r.write.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partitioned:
        writer.partitionBy("year").csv(out)
    else:
        writer.csv(out)
    back = read_results_csv(spark, out, partitioned=partitioned)
    assert back.where("state = ''").count() == r.where("state = ''").count() > 0
    want = sorted(map(tuple, races.loyal_runner_years(r).collect()))
    assert sorted(map(tuple, races.loyal_runner_years(back).collect())) == want


def test_attached_csv_years_read_like_the_stored_table(spark, sf001, scratch):
    from paceline.sources.tables import create_results_csv_table, drop_table

    r = read_table(spark, sf001, "marathon_results").where("city is not null and state is not null and country is not null")
    r.write.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).partitionBy("year").csv(f"{scratch}/csv")
    years = {x["year"]: f"{scratch}/csv/year={x['year']}" for x in r.select("year").distinct().collect()}
    first = min(years)
    try:
        some = create_results_csv_table(spark, "attached_results", f"{scratch}/table", {first: years[first]})
        assert some.count() == r.where(F.col("year") == first).count()
        back = create_results_csv_table(spark, "attached_results", f"{scratch}/table", years)
        assert back.columns == r.columns and back.where("state = ''").count() == r.where("state = ''").count() > 0
        assert {f.split("year=")[1][:4] for f in back.where(F.col("year") == first).inputFiles()} == {str(first)}
        want = sorted(map(tuple, races.loyal_runner_years(r).collect()))
        assert sorted(map(tuple, races.loyal_runner_years(back).collect())) == want
    finally:
        spark.sql("DROP VIEW IF EXISTS attached_results")
        drop_table(spark, "attached_results_files")
