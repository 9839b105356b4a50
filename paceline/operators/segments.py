"""Course segments of the marathon and the unpivot of cumulative split times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.times import duration_seconds

# The ten course segments: (check_point in tens of km, start column, end column, km).
# A start of None means the gun (0 seconds). Segment 2.5 starts at 20k, so it
# overlaps 2.1 (20k to half); a plain lag() over the splits would be wrong.
SEGMENTS = [
    (0.5, None, "time_5k", 5.0),
    (1.0, "time_5k", "time_10k", 5.0),
    (1.5, "time_10k", "time_15k", 5.0),
    (2.0, "time_15k", "time_20k", 5.0),
    (2.1, "time_20k", "time_half", 1.1),
    (2.5, "time_20k", "time_25k", 5.0),
    (3.0, "time_25k", "time_30k", 5.0),
    (3.5, "time_30k", "time_35k", 5.0),
    (4.0, "time_35k", "time_40k", 5.0),
    (4.2, "time_40k", "time_total", 2.2),
]

# The same segments without the half (used by the even-pace profiles).
SEGMENTS_NO_HALF = [s for s in SEGMENTS if s[0] != 2.1]

# Whole-race distance in km used for the even pace.
RACE_KM = 42.2

TIME_COLUMNS = ["time_5k", "time_10k", "time_15k", "time_20k", "time_half",
                "time_25k", "time_30k", "time_35k", "time_40k", "time_total"]


def _sec_name(c: str) -> str:
    return f"_s_{c}"


def with_split_seconds(df: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Add one parsed-seconds column per time column (parsed once, reused per segment)."""
    return df.select("*", *[duration_seconds(c).alias(_sec_name(c)) for c in columns])


def segment_struct(seg, extra: dict | None = None):
    """struct(check_point, seconds, pace[, extra...]) for one segment of a row."""
    cp, start, end, km = seg
    end_s = F.col(_sec_name(end))
    seconds = end_s if start is None else end_s - F.col(_sec_name(start))
    fields = [
        F.lit(cp).alias("check_point"),
        seconds.cast("long").alias("seconds"),
        (seconds / F.lit(km)).alias("pace"),
    ]
    for name, value in (extra or {}).items():
        fields.append(value.alias(name))
    return F.struct(*fields)


def unpivot_segments(df: DataFrame, ids: Sequence[str], segments=SEGMENTS) -> DataFrame:
    """Wide cumulative times -> one row per (input row, segment), NULL paces kept.

    One ``inline`` over an array of structs: a single scan of the input,
    where a chain of ``UNION ALL`` branches would scan it once per segment.
    Output: ``ids..., check_point, seconds, pace``.
    """
    parsed = with_split_seconds(df.select(*ids, *TIME_COLUMNS))
    return parsed.select(*ids, F.inline(F.array(*[segment_struct(s) for s in segments])))
