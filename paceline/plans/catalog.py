"""Race catalogue and event results, from fetched XML pages.

Each page is parsed once on the executors into compact nested arrays
(``parse_race_pages`` / ``parse_result_pages``); fetch choice runs on page
metadata only,
and the parsed pages - not the bodies - are semi-joined to the chosen
fetches. Field cleaning, lookups, explosion into rows, caps, counts and
joins are native Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.text import casefold, clean_text, unicode_strip
from paceline.functions.times import chip_seconds
from paceline.operators.relational import latest_per_key, top_k
from paceline.session import materialize
from paceline.sources.schemas import EVENT_FIELDS, RACE_ADDRESS_FIELDS, RACE_FIELDS, RESULT_FIELDS
from paceline.sources.xml_pages import page_statuses, parse_race_pages, parse_result_pages

RESULT_KEYS = ["race_id", "event_id", "page_no"]


def _chosen(pages: DataFrame, keys) -> DataFrame:
    meta = pages.select(*keys, "fetched_at", "page_id")
    return latest_per_key(meta, list(keys), ["fetched_at", "page_id"], []).select("page_id")


# ---------------------------------------------------------------- races


def parsed_race_pages(pages: DataFrame) -> DataFrame:
    """Chosen, parsed race pages: page_id, page_no, fetched_at, status, races."""
    parsed = parse_race_pages(pages.select("page_id", "page_no", "fetched_at", "body"))
    return parsed.join(_chosen(pages, ["page_no"]), "page_id", "left_semi")


def _race_rows(parsed: DataFrame) -> DataFrame:
    """One row per race child of a usable page, with its position from 1."""
    usable = parsed.where(F.col("status") != "missing")
    return usable.select("page_id", "page_no", F.posexplode("races").alias("_pos", "_race")).select(
        "page_id", "page_no", (F.col("_pos") + 1).alias("pos"), "_race"
    )


def races_table(pages: DataFrame) -> DataFrame:
    """One row per race with a race_id child: 16 cleaned fields, page_no, pos."""
    return races_from_parsed(parsed_race_pages(pages))


def races_from_parsed(parsed: DataFrame) -> DataFrame:
    """``races_table`` over pages that are already parsed."""
    names = RACE_FIELDS + RACE_ADDRESS_FIELDS
    rows = _race_rows(parsed).where(F.col("_race.has_id"))
    return rows.select(
        *[clean_text(F.get(F.col("_race.fields"), i)).alias(n) for i, n in enumerate(names)],
        F.col("page_no").cast("int").alias("page_no"),
        F.col("pos").cast("int").alias("pos"),
    )


def events_table(pages: DataFrame) -> DataFrame:
    """One row per race/events/event with an event_id child, of races with a race_id."""
    return events_from_parsed(parsed_race_pages(pages))


def events_from_parsed(parsed: DataFrame) -> DataFrame:
    """``events_table`` over pages that are already parsed."""
    rows = _race_rows(parsed).where(F.col("_race.has_id"))
    ev = rows.select(
        clean_text(F.get(F.col("_race.fields"), 0)).alias("race_id"),
        "page_no",
        F.col("pos").alias("race_pos"),
        F.posexplode("_race.events").alias("_epos", "_ev"),
    ).where(F.col("_ev.has_id"))
    return ev.select(
        "race_id",
        *[clean_text(F.get(F.col("_ev.fields"), i)).alias(n) for i, n in enumerate(EVENT_FIELDS)],
        F.col("page_no").cast("int").alias("page_no"),
        F.col("race_pos").cast("int").alias("race_pos"),
        (F.col("_epos") + 1).cast("int").alias("event_pos"),
    )


def cap_races(races: DataFrame, n: int = 10000) -> DataFrame:
    """The first ``n`` races in page order (page_no, pos)."""
    return top_k(races.select("race_id", "name", "page_no", "pos"), [F.col("page_no"), F.col("pos")], n)


def races_by_state(races: DataFrame) -> DataFrame:
    """Distinct race ids per (country_code, state)."""
    return races.groupBy("country_code", "state").agg(F.countDistinct("race_id").alias("races"))


# ---------------------------------------------------------------- results


def parsed_result_pages(pages: DataFrame) -> DataFrame:
    """Chosen, parsed result pages: page_id, race_id, event_id, page_no, status, results."""
    parsed = parse_result_pages(pages.select("page_id", "race_id", "event_id", "page_no", "fetched_at", "body"))
    return parsed.join(_chosen(pages, RESULT_KEYS), "page_id", "left_semi")


def results_from_parsed(parsed: DataFrame, keep=()) -> DataFrame:
    """One row per result element: ids, page_no, pos and the 14 cleaned fields ('' if absent)."""
    usable = parsed.where(F.col("status") != "missing")
    rows = usable.select(
        *keep, "race_id", "event_id", "page_no", F.posexplode("results").alias("_pos", "_fields")
    )
    return rows.select(
        *keep, "race_id", "event_id",
        F.col("page_no").cast("int").alias("page_no"),
        (F.col("_pos") + 1).cast("int").alias("pos"),
        *[clean_text(F.col("_fields")[n]).alias(n) for n in RESULT_FIELDS],
    )


def results_table(pages: DataFrame) -> DataFrame:
    return results_from_parsed(parsed_result_pages(pages))


def latest_result_pages(pages: DataFrame) -> DataFrame:
    """Per requested page, its newest fetch and how many fetches there were."""
    meta = pages.select(*RESULT_KEYS, "fetched_at", "page_id")
    out = meta.groupBy(*RESULT_KEYS).agg(
        F.max(F.struct("fetched_at", "page_id")).alias("_w"), F.count(F.lit(1)).alias("fetches")
    )
    return out.select(*RESULT_KEYS, F.col("_w.page_id").alias("page_id"), F.col("_w.fetched_at").alias("fetched_at"), "fetches")


def fetch_history(pages: DataFrame) -> DataFrame:
    """Per requested page, its newest fetch, the number of ``fetches``, and their ``page_ids``."""
    one = pages.select(*RESULT_KEYS, "page_id", "fetched_at", F.lit(1).alias("fetches"), F.array("page_id").alias("page_ids"))
    return merge_fetch_histories(one)


def merge_fetch_histories(histories: DataFrame) -> DataFrame:
    """One history per requested page. A fetch in several of them counts once."""
    newest = F.max(F.struct("fetched_at", "page_id")).alias("_w")
    merged = histories.groupBy(*RESULT_KEYS).agg(newest, F.array_distinct(F.flatten(F.collect_set("page_ids"))).alias("page_ids"))
    return merged.select(*RESULT_KEYS, "_w.page_id", "_w.fetched_at", F.size("page_ids").alias("fetches"), "page_ids")


def cap_results_per_event(results: DataFrame, n: int = 200, bucket_pages: int = 1024) -> DataFrame:
    """The first ``n`` results of each event in (page_no, pos) order.

    A result is kept when the results on earlier pages of its event plus its
    position do not exceed ``n``. Those page offsets are a two-level prefix
    sum over per-page counts: running totals over buckets of
    ``bucket_pages`` consecutive page numbers, then running totals inside each
    bucket. No window ever holds more than one row per bucket or per page of a
    bucket, so an event with a very large share of all pages is spread over
    many tasks instead of one. The (compact) results are checkpointed first,
    which runs the plan that produces them.
    """
    ev = ["race_id", "event_id"]
    # The page counts and the final join both read the results: write them
    # once (eagerly) so the page parsing behind them runs a single time.
    results = materialize(results.select(*ev, "page_no", "pos", "result_id"))
    pages = results.groupBy(*ev, "page_no").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_bucket", F.floor(F.col("page_no") / F.lit(bucket_pages))
    )
    buckets = pages.groupBy(*ev, "_bucket").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*ev).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_off = buckets.select(*ev, "_bucket", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_boff"))
    inside = Window.partitionBy(*ev, "_bucket").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    page_off = pages.select(*ev, "_bucket", "page_no", F.coalesce(F.sum("_c").over(inside), F.lit(0)).alias("_poff"))
    offsets = (
        page_off.join(bucket_off.where(F.col("_boff") < n), [*ev, "_bucket"], "inner")
        .select(*ev, "page_no", (F.col("_boff") + F.col("_poff")).alias("_off"))
        .where(F.col("_off") < n)
    )
    kept = results.join(offsets, [*ev, "page_no"], "inner").where(F.col("_off") + F.col("pos") <= n)
    return kept.select("race_id", "event_id", "page_no", "pos", "result_id")


def results_per_event(parsed: DataFrame) -> DataFrame:
    """Used pages, result elements and distinct non-empty result ids per event."""
    usable = parsed.where(F.col("status") != "missing")
    rows = usable.select(
        "race_id", "event_id", "page_no", F.posexplode_outer("results").alias("_pos", "_fields")
    ).select(
        "race_id", "event_id", "_pos",
        clean_text(F.col("_fields")["result_id"]).alias("_rid"),
    )
    return rows.groupBy("race_id", "event_id").agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("pages"),
        F.count("_pos").alias("results"),
        F.countDistinct(F.when(F.col("_pos").isNotNull() & (F.col("_rid") != ""), F.col("_rid"))).alias("distinct_ids"),
    )


def results_enriched(results: DataFrame, races: DataFrame, events: DataFrame) -> DataFrame:
    """Each result with its race's name and state, its event's name and distance, and chip seconds.

    The race and event dimensions are reduced to one row per id (the first
    listing in page order); adaptive execution broadcasts them at run time
    when their measured size is small and keeps a shuffle join otherwise.
    They are stored first, so that a shuffle join can split a hot race.
    """
    race_dim = races.groupBy("race_id").agg(F.min(F.struct("page_no", "pos", "name", "state")).alias("_r")).select(
        "race_id", F.col("_r.name").alias("race_name"), F.col("_r.state").alias("state")
    )
    event_dim = events.groupBy("race_id", "event_id").agg(
        F.min(F.struct("page_no", "race_pos", "event_pos", "name", "distance")).alias("_e")
    ).select("race_id", "event_id", F.col("_e.name").alias("event_name"), F.col("_e.distance").alias("distance"))
    res = results.select("race_id", "event_id", "page_no", "pos", "result_id", "chip_time")
    out = res.join(materialize(race_dim), "race_id", "left").join(materialize(event_dim), ["race_id", "event_id"], "left")
    return out.select(
        "race_id", "event_id", "page_no", "pos", "result_id", "race_name", "state", "event_name", "distance",
        chip_seconds("chip_time").alias("chip_seconds"),
    )


def event_finish_stats(results: DataFrame) -> DataFrame:
    """Finishers, fastest and median (position ceil(n/2)) chip seconds per event.

    ``percentile_disc`` keeps a value->count map per group and merges it
    across tasks, so the median is exact without sorting an event in one task.
    """
    timed = results.select("race_id", "event_id", chip_seconds("chip_time").alias("_s")).where(F.col("_s").isNotNull())
    return timed.groupBy("race_id", "event_id").agg(
        F.count(F.lit(1)).alias("finishers"),
        F.min("_s").alias("fastest"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _s)").alias("median"),
    )


def catalog_page_status(race_pages: DataFrame, result_pages: DataFrame) -> DataFrame:
    """missing / empty / ok for every fetch of both catalogue page kinds."""
    races = page_statuses(race_pages.select("page_id", "page_no", "fetched_at", "body"), "races", "race")
    races = races.select(F.lit("race").alias("kind"), "page_id", "page_no", "fetched_at", "status")
    results = page_statuses(result_pages.select("page_id", "page_no", "fetched_at", "body"), "results", "result")
    results = results.select(F.lit("result").alias("kind"), "page_id", "page_no", "fetched_at", "status")
    return races.unionByName(results)


def quarantined_xml_pages(pages: DataFrame, keys, root_tag: str, item_tag: str) -> DataFrame:
    """page_id and reason ('superseded' or 'missing') of fetches that contribute nothing."""
    chosen = _chosen(pages, keys).select("page_id", F.lit(True).alias("_c"))
    status = page_statuses(pages.select("page_id", *keys, "fetched_at", "body"), root_tag, item_tag)
    status = status.withColumnRenamed("status", "_s")
    j = status.join(chosen, "page_id", "left")
    reason = F.when(F.col("_c").isNull(), "superseded").when(F.col("_s") == "missing", "missing")
    return j.select("page_id", *keys, "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def event_results_distinct(results: DataFrame) -> DataFrame:
    """One row per (race_id, event_id, non-empty result_id): its first listing in page order.

    Refetched pages and repeated result ids otherwise count a runner more than
    once. A ``min`` over a (page_no, pos, fields...) struct reduces copies
    before the shuffle.
    """
    keep = ["place", "bib", "first_name", "last_name", "gender", "chip_time"]
    firsts = (
        results.where(F.col("result_id") != "")
        .groupBy("race_id", "event_id", "result_id")
        .agg(F.min(F.struct("page_no", "pos", *keep)).alias("_f"), F.count(F.lit(1)).alias("copies"))
    )
    return firsts.select(
        "race_id", "event_id", "result_id", F.col("_f.page_no").alias("page_no"), F.col("_f.pos").alias("pos"),
        *[F.col(f"_f.{c}").alias(c) for c in keep], "copies",
    )


def event_pace_distribution(results: DataFrame, width: int = 30) -> DataFrame:
    """Results per event and ``width``-second bucket of pace per mile.

    Paces read like chip times (``m:ss`` or ``h:mm:ss``, optional fraction);
    an unreadable pace is a NULL bucket. One partial aggregate per task
    before the shuffle, so a hot event costs one row per task and bucket.
    """
    pace = chip_seconds("pace")
    bucket = F.floor(pace / F.lit(width)).cast("long")
    return results.groupBy("race_id", "event_id", bucket.alias("pace_bucket")).agg(F.count(F.lit(1)).alias("results"))


def event_standings(results: DataFrame) -> DataFrame:
    """Every timed result of an event with its place by chip time, overall and within its gender.

    A result id listed more than once counts at its first place in page order.
    Equal times share a place. Places are running totals over the distinct
    times of an event, of which the clock allows only so many, so no window
    holds all results of a large event.
    """
    ev = ["race_id", "event_id"]
    timed = results.select(*ev, "page_no", "pos", "result_id", "gender", chip_seconds("chip_time").alias("chip_seconds")).where(
        F.col("chip_seconds").isNotNull()
    )
    fields = ["page_no", "pos", "gender", "chip_seconds"]
    # Results without an id are told apart by their place on the pages.
    place = F.when(F.col("result_id") == "", F.struct("page_no", "pos")).alias("_place")
    firsts = timed.where(F.col("result_id").isNotNull()).groupBy(*ev, "result_id", place).agg(F.min(F.struct(*fields)).alias("_f"))
    once = materialize(firsts.select(*ev, "result_id", *[F.col(f"_f.{c}").alias(c) for c in fields]))
    counts = once.groupBy(*ev, "gender", "chip_seconds").agg(F.count(F.lit(1)).alias("_n"))
    faster = Window.partitionBy(*ev).orderBy("chip_seconds").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    peers = Window.partitionBy(*ev, "chip_seconds")
    rivals = Window.partitionBy(*ev, "gender").orderBy("chip_seconds").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select(
        *ev, "gender", "chip_seconds",
        (1 + F.sum("_n").over(faster) - F.sum("_n").over(peers)).alias("place"),
        F.when(F.col("gender") != "", 1 + F.coalesce(F.sum("_n").over(rivals), F.lit(0))).alias("gender_place"),
        (F.col("chip_seconds") - F.min("chip_seconds").over(faster)).alias("behind"),
    )
    return once.join(places, [*ev, "gender", "chip_seconds"]).select(
        *ev, "page_no", "pos", "result_id", "gender", "chip_seconds", "place", "gender_place", "behind"
    )


def result_crawl_gaps(result_pages: DataFrame, events: DataFrame, bucket_pages: int = 1024) -> DataFrame:
    """The result pages that each event still lacks, as ranges.

    A page is held if its newest fetch is a results document. An event ends at
    its first held page without results, else one page after its last held
    one. Each fetched page looks back to the last held page before it, first
    among ``bucket_pages`` neighbouring pages and then among whole buckets, so
    that no window holds all pages of a large event. ``failed`` counts the
    pages of a range that were fetched in vain.
    """
    ev = ["race_id", "event_id"]
    status = page_statuses(result_pages.select("page_id", *RESULT_KEYS, "fetched_at", "body"), "results", "result")
    status = status.join(_chosen(result_pages, RESULT_KEYS), "page_id", "left_semi").where("page_no >= 1")
    held = F.col("status") != "missing"
    pages = materialize(status.select(*ev, F.col("page_no").cast("long").alias("page_no"), held.alias("held"), (F.col("status") == "empty").alias("last")).distinct())
    known = events.select(*ev).union(result_pages.select(*ev)).select(*ev, F.lit(None).cast("long").alias("page_no"), F.lit(False).alias("held"), F.lit(False).alias("last"))
    ends = pages.unionByName(known).groupBy(*ev).agg(
        F.coalesce(F.min(F.when(F.col("last"), F.col("page_no"))), F.max(F.when(F.col("held"), F.col("page_no"))) + 1, F.lit(1)).alias("end")
    )
    e = ends.select(*[F.col(c).alias(f"_{c}") for c in ev], "end")
    within = F.col("race_id").eqNullSafe(F.col("_race_id")) & F.col("event_id").eqNullSafe(F.col("_event_id")) & (F.col("page_no") <= F.col("end"))
    after = ends.select(*ev, (F.col("end") + 1).alias("page_no"), F.lit(True).alias("held"))
    points = pages.join(e, within).select(*ev, "page_no", "held").unionByName(after).withColumn("bucket", F.floor(F.col("page_no") / bucket_pages))
    held_page = F.when(F.col("held"), F.col("page_no"))
    buckets = points.groupBy(*ev, "bucket").agg(F.max(held_page).alias("top"), F.collect_list(F.struct("page_no", "held")).alias("points"))
    earlier = Window.partitionBy(*ev).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*ev, "bucket").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    looked = buckets.withColumn("before", F.max("top").over(earlier)).select(*ev, "bucket", "before", F.inline("points"))
    looked = looked.withColumn("since", F.coalesce(F.max(held_page).over(inside), F.col("before"), F.lit(0)))
    gaps = looked.groupBy(*ev, "since").agg((F.min(held_page) - 1).alias("last_page"), F.count_if(~F.col("held")).alias("failed"))
    return gaps.where("last_page > since").select(*ev, (F.col("since") + 1).cast("long").alias("first_page"), "last_page", "failed")


def runner_race_history(marathon: DataFrame, results: DataFrame, races: DataFrame, events: DataFrame, distance: str = "26.2 Miles") -> DataFrame:
    """Each marathon runner's catalogued races, and their best chip time there over ``distance``.

    Runner and result agree in folded names, gender and home state, and in
    birth year by one at most. Results are summed up by person before runners
    look theirs up, so a common name costs no pairs.
    """
    who = ["first", "last", "gender", "state"]

    def person(df: DataFrame, first: str, last: str, state: str, born, *keep) -> DataFrame:
        names = [casefold(unicode_strip(c)).alias(n) for c, n in ((first, "first"), (last, "last"))]
        return df.select(*keep, *names, "gender", F.col(state).alias("state"), born.cast("int").alias("born"))

    whole = lambda df: df.where(" and ".join(f"{c} != ''" for c in who) + " and born is not null")
    runners = person(marathon, "fname", "lname", "state", F.col("year") - F.col("age"), "year", "bib").distinct()

    dates = races.groupBy("race_id").agg(F.min(F.struct("page_no", "pos", "last_date")).alias("_r")).select("race_id", F.col("_r.last_date").alias("last_date"))
    lengths = events.groupBy("race_id", "event_id").agg(F.min(F.struct("page_no", "race_pos", "event_pos", "distance")).alias("_e"))
    lengths = lengths.select("race_id", "event_id", F.col("_e.distance").alias("distance"))
    run = results.join(dates, "race_id").join(lengths, ["race_id", "event_id"], "left")
    held = F.when(F.col("last_date").rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.year(F.try_to_date("last_date", "M/d/yyyy")))
    time = F.when(F.col("distance") == distance, chip_seconds("chip_time")).alias("seconds")
    found = whole(person(run, "first_name", "last_name", "state", held - F.col("age").try_cast("int"), "race_id", "event_id", time))
    by_race = found.groupBy(*who, "born", "race_id", "event_id").agg(F.min("seconds").alias("seconds"))
    near = by_race.withColumn("born", F.explode(F.array(*[F.col("born") + k for k in (-1, 0, 1)])))
    once = near.groupBy(*who, "born", "race_id", "event_id").agg(F.min("seconds").alias("seconds"))
    history = once.groupBy(*who, "born").agg(F.count(F.lit(1)).alias("races"), F.min("seconds").alias("best_seconds"))
    return runners.join(history, [*who, "born"], "left").select("year", "bib", F.coalesce("races", F.lit(0)).alias("races"), "best_seconds")
