"""DuckDB reference queries that define the expected output of the signal jobs."""

from marquee.plans.collection.sql import API_RELEASE_DATES_SQL
from marquee.plans.sql import (
    LISTED_MOVIES_SQL,
    parse_integer,
    json_elements,
    parse_timestamp,
    parse_long_date,
)
from marquee.plans.titles.sql import MATCHED_MOVIES_SQL, US_MOVIE_CATALOG_SQL

DAILY_INTEREST_SQL = """
SELECT * FROM search_interest
QUALIFY row_number() OVER (PARTITION BY keyword, interest_date ORDER BY fetched_at DESC) = 1
"""

RELEASE_INTEREST_SQL = f"""
SELECT row_id, release_day,
       CASE WHEN release_day <= DATE '2026-01-01' THEN coalesce(avg(interest), 0) END AS interest_average
FROM ({LISTED_MOVIES_SQL})
LEFT JOIN ({DAILY_INTEREST_SQL}) ON keyword = title AND interest_date BETWEEN release_day - 30 AND release_day
GROUP BY row_id, release_day
"""

PRERELEASE_INTEREST_SQL = (
    f"SELECT * FROM ({RELEASE_INTEREST_SQL}) WHERE year(release_day) > 1990"
)


def reviews_before_cutoff(movies: str, key: str) -> str:
    """Build a subquery for each movie's distinct reviews that precede its first post-release review."""
    return f"""(
        SELECT m.{key}, r.* EXCLUDE (tconst)
        FROM ({movies}) m JOIN (SELECT DISTINCT * FROM user_reviews) r USING (tconst)
        WHERE release_day IS NOT NULL
        QUALIFY count(*) FILTER ({parse_long_date("review_date")} > release_day)
            OVER (PARTITION BY m.{key} ORDER BY review_id) = 0)"""


def vector_sums(reviews: str, key: str) -> str:
    """Build a subquery for the count and element-wise sum of valid embeddings per key."""
    return f"""(
        SELECT {key}, any_value(vectors) AS vectors, list(total ORDER BY place) AS totals FROM (
            SELECT {key}, place, count(*) AS vectors, sum(element::DOUBLE) AS total FROM (
                SELECT {key}, unnest(embedding) AS element, generate_subscripts(embedding, 1) AS place FROM {reviews}
                WHERE len(embedding) = 384 AND len([x FOR x IN embedding IF isfinite(x)]) = 384
            ) GROUP BY {key}, place
        ) GROUP BY {key})"""


ZERO_VECTOR = "[0::DOUBLE FOR x IN range(384)]"

PRERELEASE_REVIEW_ROWS_SQL = f"""
SELECT row_id, tconst, review_id, concat(r.title, '. ', body) AS review_text
FROM ({MATCHED_MOVIES_SQL}) JOIN {reviews_before_cutoff(MATCHED_MOVIES_SQL, "row_id")} r USING (row_id)
"""

PRERELEASE_REVIEW_TEXTS_SQL = f"""
WITH texts AS (
    SELECT row_id, count(*) AS reviews, list(concat(title, '. ', body) ORDER BY review_id) AS sentences,
           string_agg(concat_ws(' ', nullif(title, ''), nullif(body, '')), chr(10) ORDER BY review_id) AS joined
    FROM {reviews_before_cutoff(MATCHED_MOVIES_SQL, "row_id")} GROUP BY row_id
)
SELECT row_id, tconst, coalesce(reviews, 0) AS review_count, coalesce(sentences, []) AS review_texts,
       coalesce(joined, '') AS review_blob
FROM ({MATCHED_MOVIES_SQL}) LEFT JOIN texts USING (row_id)
"""

REVIEW_VECTOR_SUMS_SQL = f"""
SELECT tconst, coalesce(vectors, 0) AS vector_count, coalesce(totals, {ZERO_VECTOR}) AS review_vector
FROM ({API_RELEASE_DATES_SQL})
LEFT JOIN {vector_sums(reviews_before_cutoff(API_RELEASE_DATES_SQL, "tconst"), "tconst")} USING (tconst)
WHERE release_day IS NOT NULL
"""

LISTED_REVIEW_MEANS_SQL = f"""
SELECT row_id, coalesce(vectors, 0) AS vector_count,
       coalesce([x / vectors FOR x IN totals], {ZERO_VECTOR}) AS review_mean
FROM movie_budgets LEFT JOIN {vector_sums(reviews_before_cutoff(MATCHED_MOVIES_SQL, "row_id"), "row_id")} USING (row_id)
"""

_HOUR = parse_timestamp(
    "(element ->> 'timestamp')", "[0-9]{8}([01][0-9]|2[0-3])", "%Y%m%d%H"
)

PAGE_VIEW_SERIES_SQL = f"""
SELECT * FROM (
    SELECT request_key AS article, place::INTEGER AS item_no, ({_HOUR})::DATE AS view_date,
           {parse_integer("(element -> 'views')::VARCHAR", "BIGINT")} AS views
    FROM {json_elements("page_views", "$.items[*]")}
) WHERE view_date IS NOT NULL AND views IS NOT NULL
"""

_LAST_MONTH = "BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'"

PAGE_VIEW_SUMMARY_SQL = f"""
SELECT tconst, coalesce(sum(views), 0)::BIGINT AS total_views, coalesce(avg(views), 0) AS avg_daily_views,
       coalesce(max(views), 0) AS peak_views
FROM ({US_MOVIE_CATALOG_SQL}) LEFT JOIN ({PAGE_VIEW_SERIES_SQL}) ON article = primary_title AND view_date {_LAST_MONTH}
GROUP BY tconst
"""

REVISIONS_SQL = """
SELECT DISTINCT rev_id, article, edited_at, coalesce(editor, 'Unknown') AS editor, coalesce(size_bytes, 0) AS size_bytes
FROM page_edits
"""

PAGE_EDIT_SUMMARY_SQL = f"""
SELECT article, count(*) AS edit_count, count(DISTINCT editor) AS unique_editors, count(*) / 30 AS edits_per_day
FROM ({REVISIONS_SQL}) WHERE edited_at::DATE {_LAST_MONTH} GROUP BY article
"""

TOP_EDITORS_SQL = f"""
SELECT article, (row_number() OVER (PARTITION BY article ORDER BY count(*) DESC, editor))::INTEGER AS editor_rank,
       editor, count(*) AS edit_count
FROM ({REVISIONS_SQL}) WHERE edited_at::DATE {_LAST_MONTH} GROUP BY article, editor QUALIFY editor_rank <= 10
"""

DAILY_EDIT_COUNTS_SQL = f"""
SELECT article, edited_at::DATE AS edit_date, count(*) AS edit_count FROM ({REVISIONS_SQL}) GROUP BY ALL
"""

EXACT_EDITOR_COUNTS_SQL = f"""
SELECT article, count(DISTINCT editor) AS editors, min(edited_at)::DATE AS first_edit_date,
       max(edited_at)::DATE AS last_edit_date
FROM ({REVISIONS_SQL}) GROUP BY article
"""

_SECOND = parse_timestamp(
    "(element ->> 'timestamp')",
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ",
    "%Y-%m-%dT%H:%M:%SZ",
)

REVISION_MERGE_SQL = f"""
WITH incoming AS (
    SELECT try_cast(element ->> 'revid' AS BIGINT) AS rev_id, request_key AS article, {_SECOND} AS edited_at,
           coalesce(element ->> 'user', 'Unknown') AS editor,
           coalesce(try_cast(element ->> 'size' AS BIGINT), 0) AS size_bytes, fetch_id, place
    FROM {json_elements("revisions", "$.query.pages.*.revisions[*]")}
)
SELECT *, false AS is_new FROM ({REVISIONS_SQL})
UNION ALL
SELECT * EXCLUDE (fetch_id, place), true FROM incoming ANTI JOIN page_edits USING (rev_id)
WHERE rev_id IS NOT NULL AND edited_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rev_id ORDER BY fetch_id DESC, place) = 1
"""

_BEFORE_RELEASE = "BETWEEN m.release_day - 30 AND m.release_day"

PRERELEASE_BUZZ_SQL = f"""
WITH movies AS (SELECT * FROM ({US_MOVIE_CATALOG_SQL}) JOIN ({API_RELEASE_DATES_SQL}) USING (tconst)),
edits AS (
    SELECT tconst, count(rev_id) AS edit_count, count(DISTINCT editor) AS unique_editors
    FROM movies m LEFT JOIN ({REVISIONS_SQL}) ON article = primary_title AND edited_at::DATE {_BEFORE_RELEASE}
    GROUP BY tconst
), reviews AS (
    SELECT m.tconst, count(DISTINCT review_id) AS review_count
    FROM movies m LEFT JOIN user_reviews r ON r.tconst = m.tconst AND {parse_long_date("review_date")} {_BEFORE_RELEASE}
    GROUP BY m.tconst
), searches AS (
    SELECT tconst, coalesce(avg(interest), 0) AS interest_average
    FROM movies m LEFT JOIN ({DAILY_INTEREST_SQL}) ON keyword = primary_title AND interest_date {_BEFORE_RELEASE}
    GROUP BY tconst
)
SELECT tconst, release_day, edit_count, unique_editors, review_count, interest_average
FROM movies JOIN edits USING (tconst) JOIN reviews USING (tconst) JOIN searches USING (tconst)
WHERE release_day IS NOT NULL
"""
