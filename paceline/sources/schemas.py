"""Explicit schemas of the stored tables and of the exported files."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

SPLIT_COLUMNS = [
    "time_5k", "time_10k", "time_15k", "time_20k", "time_half",
    "time_25k", "time_30k", "time_35k", "time_40k",
]

# The year-partitioned marathon results table: 23 stored columns plus year.
MARATHON_RESULTS = T.StructType(
    [
        T.StructField("rowid", T.IntegerType()),
        T.StructField("bib", S),
        T.StructField("lname", S),
        T.StructField("fname", S),
        T.StructField("age", T.ShortType()),
        T.StructField("gender", S),
        T.StructField("city", S),
        T.StructField("state", S),
        T.StructField("country", S),
    ]
    + [T.StructField(c, S) for c in SPLIT_COLUMNS]
    + [
        T.StructField("time_pace", S),
        T.StructField("time_total", S),
        T.StructField("place_overall", T.IntegerType()),
        T.StructField("place_gender", T.IntegerType()),
        T.StructField("place_division", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)
MARATHON_COLUMNS = [f.name for f in MARATHON_RESULTS.fields]

MARATHON_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", S),
    ]
)

RACE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", S),
    ]
)

RESULT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("race_id", S),
        T.StructField("event_id", S),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", S),
    ]
)

# The 25 survey answers, in stored order.
SURVEY_ANSWERS = [
    "Age", "Gender", "Country", "state", "self_employed", "family_history", "treatment",
    "work_interfere", "no_employees", "remote_work", "tech_company", "benefits",
    "care_options", "wellness_program", "seek_help", "anonymity", "leave",
    "mental_health_consequence", "phys_health_consequence", "coworkers", "supervisor",
    "mental_health_interview", "phys_health_interview", "mental_vs_physical", "obs_consequence",
]

SURVEY_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, S) for c in SURVEY_ANSWERS]
)

SURVEY_STAT_ANSWERS = [
    "company_support", "Age", "Gender", "Country", "state",
    "family_history", "treatment", "work_interfere", "mental_health_consequence",
]

SURVEY_STAT = T.StructType(
    [T.StructField("response_id", T.LongType())] + [T.StructField(c, S) for c in SURVEY_STAT_ANSWERS]
)

# The 24 raw cells of a stitched marathon record, in page order.
RAW_RECORD_CELLS = [
    "Bib", "Name", "Age", "M_F", "City", "State", "Country", "Citizen", "Disability",
    "5K", "10K", "15K", "20K", "Half", "25K", "30K", "35K", "40K",
    "Pace", "Proj_Time", "Official_Time", "Overall", "Gender", "Division",
]

# Race-catalogue fields kept per race, in output order.
RACE_FIELDS = [
    "race_id", "name", "fb_page_id", "last_date", "last_end_date", "next_date",
    "next_end_date", "is_draft_race", "is_private_race", "is_registration_open", "created",
]
RACE_ADDRESS_FIELDS = ["street", "city", "state", "zipcode", "country_code"]
EVENT_FIELDS = ["event_id", "name", "distance", "event_type"]

# Result fields kept per event result, in output order.
RESULT_FIELDS = [
    "result_id", "place", "bib", "first_name", "last_name", "gender", "city", "state",
    "country_code", "clock_time", "chip_time", "pace", "age", "age_percentage",
]

TABLE_SCHEMAS = {
    "marathon_results": MARATHON_RESULTS,
    "marathon_pages": MARATHON_PAGES,
    "race_pages": RACE_PAGES,
    "result_pages": RESULT_PAGES,
    "survey_responses": SURVEY_RESPONSES,
    "survey_stat": SURVEY_STAT,
}
