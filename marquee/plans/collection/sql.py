"""Expected output of the collection jobs as DuckDB SQL. Page jobs are excluded because SQL cannot parse HTML."""

from marquee.plans.sql import (
    LISTED_MOVIES_SQL,
    latest_json,
    parse_iso_date,
    json_elements,
    number,
    trim,
)
from marquee.plans.titles.sql import US_MOVIE_CATALOG_SQL

BUDGET_CSV_LOAD_SQL = f"""
SELECT row_id, nullif(m.title, '') AS title, release_day, budget, domestic_gross, worldwide_gross,
       CASE WHEN m.title IS NULL OR {trim("m.title")} = '' THEN 'no_title'
            WHEN release_day IS NULL THEN 'bad_date'
            WHEN budget IS NULL OR budget <= 0 THEN 'no_budget' END AS problem
FROM ({LISTED_MOVIES_SQL}) m
"""

API_RELEASE_DATES_SQL = f"""
SELECT tconst, {parse_iso_date("(doc ->> '$.movie_results[0].release_date')")} AS release_day
FROM ({US_MOVIE_CATALOG_SQL}) LEFT JOIN {latest_json("find")} ON request_key = tconst
"""

API_FINANCIALS_SQL = f"""
WITH ids AS (
    SELECT tconst, try_cast(doc ->> '$.movie_results[0].id' AS BIGINT) AS api_id
    FROM ({US_MOVIE_CATALOG_SQL}) LEFT JOIN {latest_json("find")} ON request_key = tconst
)
SELECT tconst, api_id, try_cast(doc ->> 'budget' AS BIGINT) AS budget, try_cast(doc ->> 'revenue' AS BIGINT) AS revenue
FROM ids LEFT JOIN {latest_json("movie")} ON request_key = api_id::VARCHAR
"""

API_TITLE_LOOKUP_SQL = f"""
WITH ids AS (
    SELECT request_key AS tconst,
           CASE WHEN json_array_length(doc, '$.movie_results') > 0 THEN 'movie'
                WHEN json_array_length(doc, '$.tv_results') > 0 THEN 'tv' END AS id_kind,
           try_cast(doc ->> ('$.' || id_kind || '_results[0].id') AS BIGINT) AS api_id
    FROM {latest_json("find")}
)
SELECT tconst, api_id, id_kind, doc ->> 'title' AS title, doc ->> 'release_date' AS release_date,
       try_cast(doc ->> 'vote_average' AS DOUBLE) AS vote_average,
       try_cast(doc ->> 'vote_count' AS BIGINT) AS vote_count
FROM ids LEFT JOIN {latest_json("movie")} ON request_key = api_id::VARCHAR
"""

API_REVIEWS_EXPORT_SQL = f"""
WITH RECURSIVE pages AS (SELECT * FROM {latest_json("movie_reviews")} WHERE doc IS NOT NULL),
walk AS (
    SELECT tconst, api_id, 1 AS page_no, request_key, doc
    FROM ({API_TITLE_LOOKUP_SQL}) JOIN pages ON request_key = api_id || '/1'
    UNION ALL
    SELECT tconst, api_id, page_no + 1, pages.request_key, pages.doc
    FROM walk JOIN pages ON pages.request_key = api_id || '/' || (page_no + 1)
    WHERE page_no < try_cast(walk.doc ->> 'total_pages' AS BIGINT)
)
SELECT tconst, page_no, place::INTEGER AS item_no, coalesce(element ->> 'author', 'Anonymous') AS author,
       try_cast(element ->> '$.author_details.rating' AS DOUBLE) AS rating,
       split_part(coalesce(element ->> 'created_at', ''), 'T', 1) AS review_date,
       coalesce(element ->> 'content', '') AS content
FROM walk JOIN {json_elements("movie_reviews", "$.results[*]")} USING (request_key)
"""


def binding_values(variable: str) -> str:
    """Return a SQL expression that lists the values bound to `variable` in `doc`, in order."""
    return f"coalesce([v FOR v IN (doc ->> '$.results.bindings[*].{variable}.value') IF v IS NOT NULL], [])"


GRAPH_FINANCIALS_SQL = f"""
SELECT request_key AS tconst,
       list_max([{number("amount")} FOR amount IN {binding_values("budget")}]) AS budget,
       list_max([{number("amount")} FOR amount IN {binding_values("revenue")}]) AS revenue
FROM {latest_json("graph_money")}
"""

GRAPH_FACTS_COLLECT_SQL = f"""
SELECT tconst, {binding_values("actorLabel")} AS actors, {binding_values("directorLabel")} AS directors,
       {binding_values("companyLabel")} AS companies, {binding_values("genreLabel")} AS genres,
       {binding_values("ratingLabel")} AS age_ratings, {number(binding_values("budget") + "[1]")} AS budget,
       nullif(left({binding_values("date")}[1], 10), '') AS release_date,
       try_cast(trunc({number(binding_values("runtime") + "[1]")}) AS INTEGER) AS runtime_minutes
FROM ({US_MOVIE_CATALOG_SQL}) LEFT JOIN {latest_json("graph_facts")} ON request_key = tconst
"""

CAST_MEMBERS_COLLECT_SQL = f"""
SELECT tconst, primary_title, start_year, {binding_values("actorLabel")} AS cast_members
FROM ({US_MOVIE_CATALOG_SQL}) LEFT JOIN {latest_json("graph_facts")} ON request_key = tconst
"""

PREFERRED_RELEASE_DATES_SQL = f"""
WITH bindings AS (
    SELECT element ->> '$.tconst.value' AS tconst, element ->> '$.releaseDate.value' AS released,
           coalesce(lower(element ->> '$.placeLabel.value') = 'united states', false) AS is_us_date,
           row_number() OVER (ORDER BY fetched_at, fetch_id, place) AS turn
    FROM {json_elements("graph_dates", "$.results.bindings[*]")}
)
SELECT tconst, split_part(released, 'T', 1) AS release_date, is_us_date
FROM bindings WHERE tconst IS NOT NULL AND released IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY CASE WHEN is_us_date THEN -turn ELSE turn END) = 1
"""

FETCH_WORKLIST_SQL = f"""
WITH needed AS (
    SELECT tconst, unnest(['box_office', 'find', 'graph_facts', 'graph_money']) AS kind FROM ({US_MOVIE_CATALOG_SQL})
)
SELECT tconst, needed.kind, count(fetch_id) AS attempts,
       first(http_status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status
FROM needed LEFT JOIN fetch_log ON request_key = tconst AND fetch_log.kind = needed.kind
GROUP BY tconst, needed.kind HAVING count(*) FILTER (http_status IN (200, 404)) = 0
"""
