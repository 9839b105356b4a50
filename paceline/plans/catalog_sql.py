"""Expected-result SQL (DuckDB dialect) for catalogue jobs that need no page parsing."""

LATEST_RESULT_PAGES_SQL = """
SELECT race_id, event_id, page_no, arg_max(page_id, (fetched_at, page_id)) AS page_id,
       max(fetched_at) AS fetched_at, COUNT(*) AS fetches
FROM result_pages GROUP BY 1, 2, 3
"""
