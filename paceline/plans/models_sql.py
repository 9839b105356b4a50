"""Expected-result SQL (DuckDB dialect) for the model-input tables over ``survey_stat``."""

_FEATURES = ["company_support", "work_interfere", "Age", "Gender", "mental_health_consequence", "family_history"]

_LONG = " UNION ALL ".join(
    [f"SELECT '{f}' AS feature, \"{f}\" AS value FROM survey_stat" for f in _FEATURES]
    + ["SELECT 'label' AS feature, treatment AS value FROM survey_stat"]
)

SURVEY_FEATURE_INDEXES_SQL = (
    f"SELECT feature, value, count, CAST(ROW_NUMBER() OVER (PARTITION BY feature ORDER BY count DESC, value) - 1 AS INTEGER) AS index "
    f"FROM (SELECT feature, value, COUNT(*) AS count FROM ({_LONG}) l WHERE value IS NOT NULL GROUP BY 1, 2) c"
)

CHECK_FEATURE_CARDINALITY_SQL = (
    f"SELECT feature, COUNT(DISTINCT value) AS categories, COUNT(DISTINCT value) + 1 AS needed_bins, "
    f"COUNT(DISTINCT value) + 1 <= 10 AS fits FROM ({_LONG}) l WHERE feature <> 'label' AND value IS NOT NULL GROUP BY 1"
)
