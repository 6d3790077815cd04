"""Shared opening of the DuckDB cross-check queries.

Each analysis module keeps, beside its DataFrame code, a plain SQL statement of the same result
that runs in DuckDB over the raw tables registered as views under their own names. They are
written in the most literal form (OR joins, self-joins, DISTINCT counts) so that they check the
rewrites the Spark code uses rather than repeat them. This prefix builds the cleaned views.
"""

CLEAN_VIEWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ball_by_ball),
w AS (SELECT DISTINCT * FROM wicket_taken),
e AS (SELECT DISTINCT * FROM extra_runs),
m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM match_info))
  WHERE rn = 1),
pm AS (SELECT DISTINCT * FROM player_match)
"""
