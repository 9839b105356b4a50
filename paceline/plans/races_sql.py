"""Expected-result SQL (DuckDB dialect) stating what the race analyses return.

Each constant reads the stored table ``marathon_results`` and is used by the
tests to check the DataFrame plans in ``paceline.plans.races``.
"""


def _sec(c: str) -> str:
    """h:mm:ss -> seconds, NULL for anything else."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN "
        f"TRY_CAST(split_part({c}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({c}, ':', 2) AS BIGINT) * 60 "
        f"+ CAST(split_part({c}, ':', 3) AS BIGINT) END)"
    )


def _round2(total: str, n: str, divisor: int = 1) -> str:
    """Half-up rounding of total/(n*divisor) to 2 places, from integers."""
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST((200 * CAST({total} AS HUGEINT) + {divisor} * {n}) // (2 * {divisor} * {n}) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) END"
    )


# Segments: check_point, start column (NULL = 0 s), end column, km.
_SEGMENTS = [
    ("0.5", None, "time_5k", "5.0"), ("1.0", "time_5k", "time_10k", "5.0"),
    ("1.5", "time_10k", "time_15k", "5.0"), ("2.0", "time_15k", "time_20k", "5.0"),
    ("2.1", "time_20k", "time_half", "1.1"), ("2.5", "time_20k", "time_25k", "5.0"),
    ("3.0", "time_25k", "time_30k", "5.0"), ("3.5", "time_30k", "time_35k", "5.0"),
    ("4.0", "time_35k", "time_40k", "5.0"), ("4.2", "time_40k", "time_total", "2.2"),
]


def _seg_seconds(start, end) -> str:
    return _sec(end) if start is None else f"({_sec(end)} - {_sec(start)})"


def _segments_union(select_ids: str, where: str, pace_name: str = "pace", segments=_SEGMENTS) -> str:
    parts = []
    for cp, start, end, km in segments:
        parts.append(
            f"SELECT {select_ids}, CAST({cp} AS DOUBLE) AS check_point, CAST({_seg_seconds(start, end)} AS BIGINT) AS seconds, "
            f"CAST({_seg_seconds(start, end)} AS DOUBLE) / CAST({km} AS DOUBLE) AS {pace_name} FROM marathon_results WHERE {where}"
        )
    return " UNION ALL ".join(parts)


_KEY = "(fname || ' ' || lname || CAST(year - age AS VARCHAR) || city || state || country)"

RUNNERS_BY_AGE_GROUP_SQL = """
SELECT CAST(age // 10 AS INTEGER) AS age_group, year, COUNT(*) AS runnercount
FROM marathon_results GROUP BY 1, 2
"""

PACE_BY_AGE_GROUP_SQL = f"""
SELECT age_group, year, {_round2('s', 'n')} AS avgTime FROM (
  SELECT CAST(age // 10 AS INTEGER) AS age_group, year, SUM({_sec('time_pace')}) AS s, COUNT({_sec('time_pace')}) AS n
  FROM marathon_results GROUP BY 1, 2) t
"""

FINISH_BY_PLACE_BAND_SQL = f"""
SELECT rank, gender, {_round2('s', 'n', 3600)} AS avgfinishtime FROM (
  SELECT CAST(place_gender // 100 AS INTEGER) AS rank, gender, SUM({_sec('time_total')}) AS s, COUNT({_sec('time_total')}) AS n
  FROM marathon_results WHERE year = 2016 GROUP BY 1, 2) t
"""

FINISH_BY_YEAR_GENDER_SQL = f"""
SELECT {_round2('s', 'n', 3600)} AS avg_time, year, gender FROM (
  SELECT year, gender, SUM({_sec('time_total')}) AS s, COUNT({_sec('time_total')}) AS n
  FROM marathon_results GROUP BY 1, 2) t
"""

FINISH_BY_TOP_COUNTRY_SQL = f"""
WITH cohort AS (
  SELECT country FROM marathon_results WHERE year = 2017 AND country IS NOT NULL
  GROUP BY country HAVING COUNT(*) > 150 ORDER BY COUNT(*) DESC, country LIMIT 10)
SELECT country, year, AVG({_sec('time_total')}) / 3600.0 AS avgTime
FROM marathon_results WHERE country IN (SELECT country FROM cohort) GROUP BY 1, 2
"""

LOYAL_RUNNER_YEARS_SQL = f"""
WITH k AS (SELECT *, {_KEY} AS runner_key FROM marathon_results),
good AS (SELECT runner_key FROM k WHERE place_gender < 1000 AND runner_key IS NOT NULL
         GROUP BY runner_key HAVING COUNT(*) > 4)
SELECT runner_key, fname, lname, year, CAST({_sec('time_total')} AS DOUBLE) / 3600 AS totaltime
FROM k WHERE runner_key IN (SELECT runner_key FROM good)
"""

LOYAL_RUNNERS_SQL = f"""
SELECT fname, lname, year, totaltime FROM ({LOYAL_RUNNER_YEARS_SQL}) t
ORDER BY fname, year, lname, totaltime NULLS FIRST LIMIT 50
"""

TOP_RUNNER_PACES_SQL = (
    "SELECT check_point, place_overall, pace_5k FROM ("
    + _segments_union("place_overall", "year = 2019 AND place_overall <= 10", "pace_5k")
    + ") t"
)

_NO_HALF = [s for s in _SEGMENTS if s[0] != "2.1"]


def _profile(where: str, segments) -> str:
    seg = _segments_union("fname", where, "pace", segments)
    avg = " UNION ALL ".join(
        f"SELECT CAST({cp} AS DOUBLE) AS check_point, 'Avg' AS fname, CAST({_sec('time_total')} AS DOUBLE) / 42.2 AS pace "
        f"FROM marathon_results WHERE {where}"
        for cp, _, _, _ in _NO_HALF
    )
    return f"SELECT check_point, fname, pace FROM ({seg}) s UNION ALL {avg}"


_TOP_FNAME = (
    "(SELECT fname FROM marathon_results WHERE year = 2019 AND fname IS NOT NULL "
    "GROUP BY fname ORDER BY COUNT(*) DESC, fname LIMIT 1)"
)

WINNER_PACE_PROFILE_SQL = _profile("year = 2019 AND place_overall = 1", _NO_HALF)

RUNNER_PACE_PROFILE_SQL = _profile(f"year = 2019 AND fname = {_TOP_FNAME}", _SEGMENTS)

RUNNER_PACE_BY_YEAR_SQL = (
    "SELECT check_point, year, pace_5k FROM ("
    + _segments_union("year", f"fname = {_TOP_FNAME}", "pace_5k")
    + ") t"
)

AGE_DISTRIBUTION_BY_GENDER_SQL = """
SELECT age, gender, COUNT(*) AS runnercount FROM marathon_results GROUP BY 1, 2
"""

FINISH_BY_AGE_GROUP_SQL = f"""
SELECT age_group, {_round2('s', 'n', 3600)} AS avg_time FROM (
  SELECT CAST(age // 10 AS INTEGER) AS age_group, SUM({_sec('time_total')}) AS s, COUNT({_sec('time_total')}) AS n
  FROM marathon_results GROUP BY 1) t
"""

COUNTRY_DISTRIBUTION_SQL = """
SELECT country, COUNT(*) AS runnercount FROM marathon_results GROUP BY 1
"""

PACE_DISTRIBUTION_SQL = f"""
SELECT CAST({_sec('time_pace')} // 30 AS BIGINT) AS pace_bucket, COUNT(*) AS runnercount
FROM marathon_results GROUP BY 1
"""

SEGMENT_PACES_SQL = (
    "SELECT year, bib, check_point, seconds, pace FROM (" + _segments_union("year, bib", "TRUE") + ") t"
)

ELITE_GAP_SQL = (
    "WITH s AS (" + _segments_union("COALESCE(place_overall <= 10, FALSE) AS elite", "year = 2019")
    + "), k AS (SELECT * FROM (VALUES (0.5, 5.0), (1.0, 5.0), (1.5, 5.0), (2.0, 5.0), (2.1, 1.1), (2.5, 5.0), "
    "(3.0, 5.0), (3.5, 5.0), (4.0, 5.0), (4.2, 2.2)) v(cp, km)) "
    "SELECT check_point, AVG(seconds) FILTER (WHERE elite) / MAX(CAST(km AS DOUBLE)) AS elite_pace, "
    "AVG(seconds) FILTER (WHERE NOT elite) / MAX(CAST(km AS DOUBLE)) AS field_pace, "
    "AVG(seconds) FILTER (WHERE elite) / MAX(CAST(km AS DOUBLE)) - AVG(seconds) FILTER (WHERE NOT elite) / MAX(CAST(km AS DOUBLE)) AS gap "
    "FROM s JOIN k ON CAST(k.cp AS DOUBLE) = s.check_point GROUP BY check_point"
)

SEGMENT_PACE_BY_GENDER_YEAR_SQL = (
    "WITH s AS (" + _segments_union("year, gender", "TRUE") + "), "
    "k AS (SELECT * FROM (VALUES (0.5, 5.0), (1.0, 5.0), (1.5, 5.0), (2.0, 5.0), (2.1, 1.1), (2.5, 5.0), "
    "(3.0, 5.0), (3.5, 5.0), (4.0, 5.0), (4.2, 2.2)) v(cp, km)) "
    "SELECT year, gender, check_point, COUNT(*) AS runners, AVG(seconds) / MAX(CAST(km AS DOUBLE)) AS pace "
    "FROM s JOIN k ON CAST(k.cp AS DOUBLE) = s.check_point WHERE seconds IS NOT NULL GROUP BY 1, 2, 3"
)

COUNTRY_SEGMENT_PACES_SQL = (
    "WITH s AS (" + _segments_union("country", "country IS NOT NULL") + "), "
    "k AS (SELECT * FROM (VALUES (0.5, 5.0), (1.0, 5.0), (1.5, 5.0), (2.0, 5.0), (2.1, 1.1), (2.5, 5.0), "
    "(3.0, 5.0), (3.5, 5.0), (4.0, 5.0), (4.2, 2.2)) v(cp, km)) "
    "SELECT country, check_point, COUNT(seconds) AS runners, AVG(seconds) / MAX(CAST(km AS DOUBLE)) AS pace "
    "FROM s JOIN k ON CAST(k.cp AS DOUBLE) = s.check_point GROUP BY 1, 2 HAVING COUNT(*) > 150"
)

RUNNER_PARTICIPATION_SQL = f"""
SELECT runner_key, COUNT(*) AS results, COUNT(DISTINCT year) AS years, MIN(year) AS first_year,
       MAX(year) AS last_year, MIN({_sec('time_total')}) AS best_seconds
FROM (SELECT *, {_KEY} AS runner_key FROM marathon_results) t
WHERE runner_key IS NOT NULL GROUP BY runner_key
"""

POSITIVE_SPLIT_SHARE_SQL = f"""
SELECT year, gender, COUNT(*) AS runners, COUNT(*) FILTER (WHERE t - h > h) AS positive,
       CAST(COUNT(*) FILTER (WHERE t - h > h) AS DOUBLE) / COUNT(*) AS share
FROM (SELECT year, gender, {_sec('time_half')} AS h, {_sec('time_total')} AS t FROM marathon_results) x
WHERE h IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
"""

MARATHON_RESULTS_DISTINCT_SQL = "SELECT DISTINCT * FROM marathon_results"

_ORDERED = ["time_5k", "time_10k", "time_15k", "time_20k", "time_half",
            "time_25k", "time_30k", "time_35k", "time_40k", "time_total"]

MARATHON_RESULTS_VALIDATION_SQL = (
    "WITH g AS (SELECT *, COUNT(*) AS copies FROM marathon_results GROUP BY ALL), "
    "f AS (SELECT year, bib, rowid, copies, "
    f"{_sec('time_total')} IS NULL AS bad_total, "
    "(" + " OR ".join(f"{_sec(c)} IS NULL" for c in _ORDERED[:9]) + ") AS bad_split, "
    "list_filter([" + ", ".join(_sec(c) for c in _ORDERED) + "], lambda x: x IS NOT NULL) AS secs, "
    "age IS NULL AS no_age, copies > 1 AS repeated FROM g), "
    "h AS (SELECT year, bib, rowid, copies, bad_total, bad_split, "
    "COALESCE(len(secs) > 1 AND list_bool_or(list_transform(range(1, len(secs)), lambda i: secs[i + 1] < secs[i])), FALSE) AS not_increasing, "
    "no_age, repeated FROM f) "
    "SELECT * FROM h WHERE bad_total OR bad_split OR not_increasing OR no_age OR repeated"
)

HOME_CITY_HEAVY_HITTERS_SQL = """
SELECT city, CAST(c AS DOUBLE) / n AS share
FROM (SELECT city, COUNT(*) AS c FROM marathon_results WHERE city IS NOT NULL GROUP BY city) x,
     (SELECT COUNT(*) AS n FROM marathon_results) t
WHERE c >= 0.01 * n
"""

PACE_FADE_BY_AGE_GROUP_SQL = f"""
SELECT CAST(age // 10 AS INTEGER) AS age_group, year, COUNT(*) AS runners,
       AVG(CAST(t - h AS DOUBLE) / h) AS mean_fade
FROM (SELECT age, year, {_sec('time_half')} AS h, {_sec('time_total')} AS t FROM marathon_results) x
WHERE h IS NOT NULL AND t IS NOT NULL AND h > 0
GROUP BY 1, 2
"""

_GAPS = [f"abs(a.{c} - b.{c})" for c in [*_ORDERED[:9], "time_total"]]

RUNNERS_TOGETHER_SQL = (
    "WITH t AS (SELECT DISTINCT year, bib, " + ", ".join(f"{_sec(c)} AS {c}" for c in [*_ORDERED[:9], "time_total"]) + " FROM marathon_results) "
    "SELECT a.year, a.bib, b.bib AS other_bib, " + " + ".join(f"CAST({g} IS NOT NULL AS INTEGER)" for g in _GAPS) + " AS checkpoints, "
    f"greatest({', '.join(_GAPS)}) AS largest_gap "
    "FROM t a JOIN t b ON a.year = b.year AND a.bib < b.bib "
    "WHERE a.time_half + b.time_half + a.time_total + b.time_total IS NOT NULL "
    f"AND greatest({', '.join(_GAPS)}) <= 20"
)
