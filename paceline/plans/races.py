"""Marathon result analyses over the year-partitioned results table.

``r`` is a DataFrame with the marathon results schema (23 columns plus
``year``). Every function returns a lazy DataFrame; filters on ``year``
prune partitions and column use prunes the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.keys import runner_key
from paceline.functions.text import casefold, unicode_strip
from paceline.functions.times import bucket_index, duration_seconds, mean_rounded
from paceline.operators.relational import repeat_entities, semi_join, top_k
from paceline.operators.segments import (
    RACE_KM,
    SEGMENTS,
    SEGMENTS_NO_HALF,
    TIME_COLUMNS,
    segment_struct,
    unpivot_segments,
    with_split_seconds,
)
from paceline.session import materialize

SEC = duration_seconds


def runners_by_age_group(r: DataFrame) -> DataFrame:
    """Runners per age decade and year -> age_group, year, runnercount."""
    return (
        r.groupBy(bucket_index("age", 10).alias("age_group"), "year")
        .agg(F.count(F.lit(1)).alias("runnercount"))
    )


def pace_by_age_group(r: DataFrame) -> DataFrame:
    """Mean pace seconds per age decade and year, half-up to 2 places -> age_group, year, avgTime."""
    return (
        r.groupBy(bucket_index("age", 10).alias("age_group"), "year")
        .agg(mean_rounded(SEC("time_pace")).alias("avgTime"))
    )


def finish_by_place_band(r: DataFrame, year: int = 2016, width: int = 100) -> DataFrame:
    """Mean finish hours per band of ``width`` gender places and gender, for one year."""
    return (
        r.where(F.col("year") == year)
        .groupBy(bucket_index("place_gender", width).alias("rank"), "gender")
        .agg(mean_rounded(SEC("time_total"), 3600).alias("avgfinishtime"))
    )


def finish_by_year_gender(r: DataFrame) -> DataFrame:
    """Mean finish hours per year and gender -> avg_time, year, gender."""
    return (
        r.groupBy("year", "gender")
        .agg(mean_rounded(SEC("time_total"), 3600).alias("avg_time"))
        .select("avg_time", "year", "gender")
    )


def finish_by_top_country(r: DataFrame, year: int = 2017, more_than: int = 150, n: int = 10) -> DataFrame:
    """Unrounded mean finish hours, in every year, of the ``n`` largest countries of ``year``.

    The cohort holds at most ``n`` rows, so it is broadcast and the results
    are filtered in place without a shuffle before the final aggregate.
    """
    cohort = (
        r.where((F.col("year") == year) & F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > more_than)
    )
    top = top_k(cohort, [F.col("_n").desc(), F.col("country").asc()], n).select("country")
    picked = semi_join(r, top, "country", broadcast_bound=n)
    return picked.groupBy("country", "year").agg((F.avg(SEC("time_total")) / F.lit(3600.0)).alias("avgTime"))


def loyal_runner_rows(r: DataFrame, place_below: int = 1000, more_than: int = 4) -> DataFrame:
    """Every row of runner keys with more than ``more_than`` rows placed below ``place_below``."""
    rows = repeat_entities(
        r, runner_key(), F.col("place_gender") < place_below, more_than, key_name="runner_key"
    )
    return rows.select(
        "runner_key", "fname", "lname", "year",
        (SEC("time_total") / F.lit(3600.0)).alias("totaltime"),
    )


def loyal_runners(r: DataFrame, place_below: int = 1000, more_than: int = 4, n: int = 50) -> DataFrame:
    """First ``n`` rows of loyal runners by fname, year, lname, totaltime (NULL first)."""
    rows = loyal_runner_rows(r, place_below, more_than).drop("runner_key")
    order = [F.col("fname").asc(), F.col("year").asc(), F.col("lname").asc(), F.col("totaltime").asc_nulls_first()]
    return top_k(rows, order, n)


def loyal_runner_years(r: DataFrame, place_below: int = 1000, more_than: int = 4) -> DataFrame:
    """All rows of loyal runners, no limit."""
    return loyal_runner_rows(r, place_below, more_than)


def top_runner_paces(r: DataFrame, year: int = 2019, top: int = 10) -> DataFrame:
    """Ten segment paces of each runner placed ``top`` or better -> check_point, place_overall, pace_5k.

    ``pace_5k`` is seconds per km. Rows are sorted within partitions only,
    like ``SORT BY``.
    """
    rows = r.where((F.col("year") == year) & (F.col("place_overall") <= top))
    segs = unpivot_segments(rows, ["place_overall"])
    return (
        segs.select("check_point", "place_overall", F.col("pace").alias("pace_5k"))
        .sortWithinPartitions("place_overall", "check_point")
    )


def _pace_profile(rows: DataFrame, segments) -> DataFrame:
    parsed = with_split_seconds(rows.select("fname", *TIME_COLUMNS))
    even = F.col("_s_time_total") / F.lit(RACE_KM)
    structs = [segment_struct(s, {"fname": F.col("fname")}) for s in segments]
    structs += [
        F.struct(
            F.lit(cp).alias("check_point"),
            F.lit(None).cast("long").alias("seconds"),
            even.alias("pace"),
            F.lit("Avg").alias("fname"),
        )
        for cp, _, _, _ in SEGMENTS_NO_HALF
    ]
    return parsed.select(F.inline(F.array(*structs))).select("check_point", "fname", "pace")


def winner_pace_profile(r: DataFrame, year: int = 2019) -> DataFrame:
    """Nine segment paces (no half) of each overall winner and nine rows of the even pace ('Avg')."""
    rows = r.where((F.col("year") == year) & (F.col("place_overall") == 1))
    return _pace_profile(rows, SEGMENTS_NO_HALF)


def most_common_fname(r: DataFrame, year: int = 2019) -> DataFrame:
    """One-row DataFrame: the fname with most rows in ``year``, ties by smallest."""
    counts = (
        r.where((F.col("year") == year) & F.col("fname").isNotNull())
        .groupBy("fname")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return top_k(counts, [F.col("_n").desc(), F.col("fname").asc()], 1).select("fname")


def _rows_with_fname(rows: DataFrame, r: DataFrame, fname: str | None, default_year: int = 2019) -> DataFrame:
    """``rows`` with the given first name, or with the most common one of ``default_year`` in ``r``."""
    if fname is not None:
        return rows.where(F.col("fname") == fname)
    # The chosen name is a single row: broadcast it (bound 1).
    return semi_join(rows, most_common_fname(r, default_year), "fname", broadcast_bound=1)


def runner_pace_profile(r: DataFrame, fname: str | None = None, year: int = 2019) -> DataFrame:
    """Ten segment paces of every runner with ``fname`` in ``year``, and nine 'Avg' even-pace rows.

    Without ``fname``, the most common first name of ``year`` is used.
    """
    rows = _rows_with_fname(r.where(F.col("year") == year), r, fname, year)
    return _pace_profile(rows, SEGMENTS)


def runner_pace_by_year(r: DataFrame, fname: str | None = None, default_year: int = 2019) -> DataFrame:
    """Ten segment paces per row with ``fname``, all years -> check_point, year, pace_5k.

    Without ``fname``, the most common first name of ``default_year`` is used.
    """
    rows = _rows_with_fname(r, r, fname, default_year)
    return unpivot_segments(rows, ["year"]).select("check_point", "year", F.col("pace").alias("pace_5k"))


def age_distribution_by_gender(r: DataFrame) -> DataFrame:
    """Runners per single year of age and gender."""
    return r.groupBy("age", "gender").agg(F.count(F.lit(1)).alias("runnercount"))


def finish_by_age_group(r: DataFrame) -> DataFrame:
    """Mean finish hours per age decade over all years, half-up to 2 places."""
    return (
        r.groupBy(bucket_index("age", 10).alias("age_group"))
        .agg(mean_rounded(SEC("time_total"), 3600).alias("avg_time"))
    )


def country_distribution(r: DataFrame) -> DataFrame:
    """Runners per country of residence over all years."""
    return r.groupBy("country").agg(F.count(F.lit(1)).alias("runnercount"))


def pace_distribution(r: DataFrame, width: int = 30) -> DataFrame:
    """Histogram of pace seconds in ``width``-second buckets; unreadable pace is a NULL bucket."""
    return (
        r.groupBy(bucket_index(SEC("time_pace"), width, "long").alias("pace_bucket"))
        .agg(F.count(F.lit(1)).alias("runnercount"))
    )


def elite_gap(r: DataFrame, year: int = 2019, top: int = 10) -> DataFrame:
    """Mean segment pace of the top ``top`` finishers against everyone else, per segment."""
    rows = r.where(F.col("year") == year).select(
        (F.coalesce(F.col("place_overall") <= top, F.lit(False))).alias("_elite"),
        *TIME_COLUMNS,
    )
    segs = unpivot_segments(rows, ["_elite"])
    km = F.col("_km")
    kms = F.create_map(*[x for s in SEGMENTS for x in (F.lit(s[0]), F.lit(s[3]))])
    agg = segs.groupBy("check_point").agg(
        F.avg(F.when(F.col("_elite"), F.col("seconds"))).alias("_e"),
        F.avg(F.when(~F.col("_elite"), F.col("seconds"))).alias("_f"),
    )
    agg = agg.withColumn("_km", kms[F.col("check_point")])
    return agg.select(
        "check_point",
        (F.col("_e") / km).alias("elite_pace"),
        (F.col("_f") / km).alias("field_pace"),
        (F.col("_e") / km - F.col("_f") / km).alias("gap"),
    )


def segment_paces(r: DataFrame) -> DataFrame:
    """Every row's seconds and pace on each of the ten segments, NULL paces kept."""
    return unpivot_segments(r, ["year", "bib"]).select("year", "bib", "check_point", "seconds", "pace")


def runner_participation(r: DataFrame) -> DataFrame:
    """Per runner key: rows, distinct years, first and last year, best finish seconds."""
    keyed = r.select(runner_key().alias("runner_key"), "year", SEC("time_total").alias("_t"))
    return (
        keyed.where(F.col("runner_key").isNotNull())
        .groupBy("runner_key")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.countDistinct("year").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min("_t").alias("best_seconds"),
        )
    )


def positive_split_share(r: DataFrame) -> DataFrame:
    """Share of runners whose second half was slower than their first, per year and gender."""
    rows = r.select("year", "gender", SEC("time_half").alias("_h"), SEC("time_total").alias("_t")).where(
        F.col("_h").isNotNull() & F.col("_t").isNotNull()
    )
    out = rows.groupBy("year", "gender").agg(
        F.count(F.lit(1)).alias("runners"),
        F.count_if((F.col("_t") - F.col("_h")) > F.col("_h")).alias("positive"),
    )
    return out.withColumn("share", F.col("positive") / F.col("runners"))


def segment_pace_by_gender_year(r: DataFrame) -> DataFrame:
    """Mean pace per segment, year and gender, over non-NULL segments."""
    segs = unpivot_segments(r, ["year", "gender"]).where(F.col("seconds").isNotNull())
    kms = F.create_map(*[x for s in SEGMENTS for x in (F.lit(s[0]), F.lit(s[3]))])
    out = segs.groupBy("year", "gender", "check_point").agg(
        F.count(F.lit(1)).alias("runners"), F.avg("seconds").alias("_mean")
    )
    return out.select("year", "gender", "check_point", "runners", (F.col("_mean") / kms[F.col("check_point")]).alias("pace"))


def country_segment_paces(r: DataFrame, more_than: int = 150) -> DataFrame:
    """Mean pace on each segment for every country with over ``more_than`` rows, NULL where nobody was timed.

    Segments are averaged per country first; the countries that count are
    then picked from ten rows each.
    """
    kms = F.create_map(*[x for s in SEGMENTS for x in (F.lit(s[0]), F.lit(s[3]))])
    out = unpivot_segments(r.where(F.col("country").isNotNull()), ["country"]).groupBy("country", "check_point").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("seconds").alias("runners"), F.avg("seconds").alias("_mean")
    )
    return out.where(F.col("_rows") > more_than).select(
        "country", "check_point", "runners", (F.col("_mean") / kms[F.col("check_point")]).alias("pace")
    )


def finish_time_quantiles_approx(r: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th/50th/90th percentile finish seconds per year and gender.

    ``percentile_approx`` merges mergeable quantile sketches across tasks, so
    a large group never has to be sorted in one place; rank error is at most
    ``n / accuracy``.
    """
    rows = r.select("year", "gender", SEC("time_total").alias("_t")).where(F.col("_t").isNotNull())
    q = F.percentile_approx("_t", [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy("year", "gender").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "year", "gender", "n",
        F.col("_q")[0].cast("long").alias("p10"),
        F.col("_q")[1].cast("long").alias("p50"),
        F.col("_q")[2].cast("long").alias("p90"),
    )


def distinct_runners_approx(r: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct runner keys per year (relative std. error ``rsd``)."""
    return r.groupBy("year").agg(F.approx_count_distinct(runner_key(), rsd).cast("double").alias("runners"))


def home_city_heavy_hitters(r: DataFrame, support: float = 0.01) -> DataFrame:
    """Home towns holding at least ``support`` of all rows, with their shares.

    Counts are exact: a partial aggregate per task, one shuffle of at most one
    row per (task, city), and a one-row total joined by broadcast.
    """
    counts = r.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("_c"))
    total = r.agg(F.count(F.lit(1)).alias("_n"))
    joined = counts.crossJoin(F.broadcast(total))
    return joined.where(F.col("_c") >= F.col("_n") * F.lit(support)).select(
        "city", (F.col("_c") / F.col("_n")).alias("share")
    )


def marathon_results_distinct(r: DataFrame) -> DataFrame:
    """One row per distinct row over all 24 columns (NULL equals NULL)."""
    return r.distinct()


def marathon_results_validation(r: DataFrame) -> DataFrame:
    """Distinct rows that fail a check, with their copy count and one flag per problem.

    Each time is parsed once; "not increasing" compares every readable time
    with the nearest readable one before it (a ``coalesce`` over the earlier
    columns), so all checks are plain native expressions.
    """
    from paceline.sources.schemas import MARATHON_COLUMNS

    grouped = r.groupBy(*MARATHON_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    ordered = TIME_COLUMNS  # 5k ... 40k, then the total
    secs = grouped.select("year", "bib", "rowid", "copies", "age", *[SEC(c).alias(f"_s{i}") for i, c in enumerate(ordered)])
    s = [F.col(f"_s{i}") for i in range(len(ordered))]
    # s[i] below the nearest readable earlier time; NULLs are skipped, equal values pass
    drops = [F.coalesce(s[i] < F.coalesce(*reversed(s[:i])), F.lit(False)) for i in range(1, len(ordered))]
    flagged = secs.select(
        "year", "bib", "rowid", "copies",
        s[-1].isNull().alias("bad_total"),
        F.greatest(*[x.isNull() for x in s[:-1]]).alias("bad_split"),
        F.greatest(*drops).alias("not_increasing"),
        F.col("age").isNull().alias("no_age"),
        (F.col("copies") > 1).alias("repeated"),
    )
    bad = F.col("bad_total") | F.col("bad_split") | F.col("not_increasing") | F.col("no_age") | F.col("repeated")
    return flagged.where(bad)


def runner_identity_links(r: DataFrame) -> DataFrame:
    """Group the (year, bib) nodes of one person across years.

    Two nodes of different years link when normalised first and last name and
    country agree and their birth years (``year - age``) differ by at most 1.
    No linked pair is ever emitted. Nodes are summarised per (name-country
    block, birth year b) into the range of race years they hold; the "hub" of
    b covers birth years b and b+1 and connects all its nodes exactly when it
    holds two distinct race years. Consecutive active hubs share the nodes of
    birth year b+1, so the components are runs of consecutive active hubs,
    labelled by one ordered window pass over at most one row per birth year of
    a block. A block holding a large share of all rows is thus reduced by
    partial aggregation before any window runs. Only the final joins touch
    every node; their sides are stored first, because Spark splits a hot key
    only between two tables that are shuffled for the join.
    """
    nodes = r.select("year", "bib", "fname", "lname", "country", "age").distinct()
    linkable = F.col("fname").isNotNull() & F.col("lname").isNotNull() & F.col("country").isNotNull() & F.col("age").isNotNull()
    nodes = nodes.select(
        "year", "bib",
        F.when(linkable, casefold(unicode_strip("fname"))).alias("_fn"),
        F.when(linkable, casefold(unicode_strip("lname"))).alias("_ln"),
        F.when(linkable, F.col("country")).alias("_co"),
        F.when(linkable, F.col("year") - F.col("age")).alias("_b"),
    )
    nodes = materialize(nodes)
    blk = ["_fn", "_ln", "_co"]
    per_b = (
        nodes.where(F.col("_b").isNotNull())
        .groupBy(*blk, "_b")
        .agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    )
    w = Window.partitionBy(*blk).orderBy("_b")
    consecutive_next = F.lead("_b").over(w) == F.col("_b") + 1
    lo = F.when(consecutive_next, F.least("_lo", F.lead("_lo").over(w))).otherwise(F.col("_lo"))
    hi = F.when(consecutive_next, F.greatest("_hi", F.lead("_hi").over(w))).otherwise(F.col("_hi"))
    hubs = per_b.select(*blk, "_b", (lo < hi).alias("_active"))
    prev_linked = (F.lag("_b").over(w) == F.col("_b") - 1) & F.coalesce(F.lag("_active").over(w), F.lit(False))
    starts = F.when(F.col("_active") & ~prev_linked, 1).otherwise(0)
    numbered = hubs.select(
        *blk, "_b", "_active", prev_linked.alias("_prev"),
        F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_island"),
    )
    # Nodes of birth year b belong to hub b-1 (if active) or hub b (if active);
    # both share the running island number, which only grows at a new run.
    member = numbered.select(*blk, "_b", F.when(F.col("_prev") | F.col("_active"), F.col("_island")).alias("_island"))
    labelled = nodes.join(materialize(member), [*blk, "_b"], "left")
    comp = F.when(
        F.col("_island").isNotNull(),
        F.to_json(F.struct(*[F.col(c) for c in blk], F.col("_island"))),
    ).otherwise(F.concat(F.lit("node:"), F.col("year").cast("string"), F.lit("/"), F.col("bib")))
    labelled = materialize(labelled.select("year", "bib", comp.alias("_comp")))
    summary = materialize(labelled.groupBy("_comp").agg(
        F.min(F.struct("year", "bib")).alias("_first"), F.count(F.lit(1)).alias("members")
    ))
    return labelled.join(summary, "_comp").select(
        "year", "bib",
        F.concat(F.col("_first.year").cast("string"), F.lit("/"), F.col("_first.bib")).alias("person"),
        "members",
    )


def runner_year_over_year(r: DataFrame) -> DataFrame:
    """Per linked person and race year: best finish seconds, and the change from
    the person's previous race year.

    Persons come from ``runner_identity_links``. Each person is first reduced
    to one row per race year (a partial aggregate), so the ordered window
    that finds the previous year holds at most one row per calendar year.
    """
    links = runner_identity_links(r)
    timed = r.select("year", "bib", SEC("time_total").alias("_t"))
    per_year = (
        timed.join(links.select("year", "bib", "person"), ["year", "bib"], "inner")
        .groupBy("person", "year")
        .agg(F.min("_t").alias("best_seconds"))
    )
    w = Window.partitionBy("person").orderBy("year")
    return per_year.select(
        "person", "year", "best_seconds",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("best_seconds").over(w).alias("prev_best_seconds"),
    ).withColumn("change_seconds", F.col("best_seconds") - F.col("prev_best_seconds"))


def pace_fade_by_age_group(r: DataFrame) -> DataFrame:
    """Mean ratio of second-half to first-half time per age decade and year.

    A row counts when its half and total times are readable and the half is
    positive; a ratio above 1 means the runner slowed down.
    """
    half, total = SEC("time_half"), SEC("time_total")
    rows = r.select(bucket_index("age", 10).alias("age_group"), "year", half.alias("_h"), total.alias("_t")).where(
        F.col("_h").isNotNull() & F.col("_t").isNotNull() & (F.col("_h") > 0)
    )
    return rows.groupBy("age_group", "year").agg(
        F.count(F.lit(1)).alias("runners"),
        F.avg((F.col("_t") - F.col("_h")) / F.col("_h")).alias("mean_fade"),
    )
