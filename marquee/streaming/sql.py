"""DuckDB reference queries for the streaming output tables after all input has been processed."""

from marquee.plans.signals.sql import (
    DAILY_INTEREST_SQL,
    REVISIONS_SQL,
    ZERO_VECTOR,
    vector_sums,
)
from marquee.plans.sql import LISTED_MOVIES_SQL

STREAM_PRERELEASE_INTEREST_SQL = f"""
SELECT row_id, count(interest)::INTEGER AS day_count, coalesce(avg(interest), 0) AS interest_average
FROM ({LISTED_MOVIES_SQL})
JOIN ({DAILY_INTEREST_SQL}) ON keyword = title AND interest_date BETWEEN release_day - 30 AND release_day
GROUP BY row_id
"""

STREAM_EDIT_ACTIVITY_SQL = f"""
SELECT article, edited_at::DATE AS edit_date, count(*) AS edit_count, count(DISTINCT editor) AS unique_editors,
       first(size_bytes ORDER BY edited_at DESC, rev_id DESC) AS last_size
FROM ({REVISIONS_SQL}) GROUP BY article, edit_date
"""

STREAM_REVIEW_VECTORS_SQL = f"""
WITH reviews AS (SELECT DISTINCT * FROM user_reviews)
SELECT tconst, review_count, coalesce(vectors, 0) AS vector_count,
       coalesce([x / vectors FOR x IN totals], {ZERO_VECTOR}) AS review_mean
FROM (SELECT tconst, count(*) AS review_count FROM reviews GROUP BY tconst)
LEFT JOIN {vector_sums("reviews", "tconst")} USING (tconst)
"""
