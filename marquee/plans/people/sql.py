"""DuckDB reference queries for the people jobs. Credit lists are parsed in Python `repr` format."""

from marquee.plans.collection.sql import binding_values
from marquee.plans.sql import (
    LISTED_MOVIES_SQL,
    latest_json,
    parse_integer,
    parse_iso_date,
    safe_ln,
    number,
    trim,
    marker_to_null,
)
from marquee.plans.titles.sql import CREW_MEMBERS_SQL, MATCHED_MOVIES_SQL

_STRING = r"""(?:'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*")"""
_FIELD = rf"{_STRING}: (?:{_STRING}|None|True|False|-?[0-9.]+)"
_ENTRY = rf"\{{(?:{_FIELD}(?:, {_FIELD})*)?\}}"
_LIST = rf"\[(?:{_ENTRY}(?:, {_ENTRY})*)?\]"


def _extract_field(key: str) -> str:
    return f"[substr(field, {len(key) + 5}) FOR field IN fields IF starts_with(field, '''{key}'': ')][-1]"


def _decode_literal(literal: str) -> str:
    tokens = (
        rf"regexp_extract_all({literal}[2:-2], '\\x..|\\u.{{4}}|\\U.{{8}}|\\.|[^\\]+')"
    )
    decoded_token = r"""CASE WHEN piece[1] <> '\' THEN piece
        WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INTEGER)
        ELSE translate(piece[2], 'nrt', chr(10) || chr(13) || chr(9)) END"""
    decoded_string = (
        f"coalesce(array_to_string([{decoded_token} FOR piece IN {tokens}], ''), '')"
    )
    return f"""CASE WHEN {literal}[1] IN ('''', '"') THEN {decoded_string} END"""


CREDIT_ROWS_SQL = f"""
WITH lists AS (
    SELECT movie_id, 'actor' AS credit_role, cast_list AS literal FROM catalog_credits
    UNION ALL SELECT movie_id, 'director', crew_list FROM catalog_credits
), entries AS (
    SELECT movie_id, credit_role, unnest(regexp_extract_all(literal, $${_ENTRY}$$)) AS entry
    FROM lists WHERE regexp_full_match(literal, $${_LIST}$$)
), printed AS (
    SELECT movie_id, credit_role, {_extract_field("id")} AS id_text, {_extract_field("name")} AS name_text, {_extract_field("job")} AS job_text
    FROM (SELECT *, regexp_extract_all(entry, $${_FIELD}$$) AS fields FROM entries)
)
SELECT movie_id, credit_role, {parse_integer("id_text", "BIGINT")} AS person_id, {_decode_literal("name_text")} AS person_name
FROM printed WHERE person_id IS NOT NULL AND (credit_role = 'actor' OR {_decode_literal("job_text")} = 'Director')
"""

CATALOG_RESULTS_SQL = f"""
SELECT *, (vote_average >= 7)::INTEGER AS is_hit FROM (
    SELECT movie_id, {parse_iso_date("release_date")} AS release_day, {number("revenue")} AS revenue,
           {number("vote_average")} AS vote_average, {number("vote_count")} AS vote_count
    FROM catalog_movies
) WHERE COLUMNS(*) IS NOT NULL
"""

CATALOG_HISTORY_SQL = f"""
SELECT movie_id, year(release_day)::INTEGER AS release_year, revenue, vote_average, vote_count, is_hit
FROM ({CATALOG_RESULTS_SQL}) WHERE year(release_day) < 2020
"""

_PAIRS = f"({CREDIT_ROWS_SQL}) JOIN ({CATALOG_HISTORY_SQL}) USING (movie_id)"
_SCORE = f"0.5 * {safe_ln('1 + avg(revenue)')} + 0.3 * (10 * avg(is_hit)) + 0.2 * ln(1 + count(revenue))"


def _credibility(role: str) -> str:
    return f"""
    SELECT person_id, person_name, avg(revenue) AS avg_box_office, median(revenue) AS median_box_office,
           max(revenue) AS max_box_office, count(*) AS movie_count, avg(is_hit) AS hit_rate,
           {_SCORE} AS credibility_score
    FROM {_PAIRS} WHERE credit_role = '{role}' AND person_name IS NOT NULL
    GROUP BY person_id, person_name HAVING count(*) >= 3"""


ACTOR_CREDIBILITY_SQL = _credibility("actor")

DIRECTOR_CREDIBILITY_SQL = (
    f"SELECT * EXCLUDE (median_box_office) FROM ({_credibility('director')})"
)

MOVIE_CREDIBILITY_SQL = f"""
WITH credits AS ({CREDIT_ROWS_SQL}),
ids AS (
    SELECT DISTINCT movie_id, lower({trim("title")}) AS title_key, year({parse_iso_date("release_date")}) AS release_year
    FROM catalog_movies WHERE movie_id IS NOT NULL
), casts AS (
    SELECT movie_id, avg(credibility_score) AS cast_mean_credibility, max(credibility_score) AS cast_max_credibility,
           count(credibility_score) AS cast_actors_with_score,
           string_agg(DISTINCT person_name, ', ' ORDER BY person_name) AS actors
    FROM credits LEFT JOIN ({ACTOR_CREDIBILITY_SQL}) USING (person_id, person_name)
    WHERE credit_role = 'actor' GROUP BY movie_id
), directors AS (
    SELECT movie_id, avg(credibility_score) AS director_mean_credibility,
           max(credibility_score) AS director_max_credibility, count(credibility_score) AS directors_with_score
    FROM credits LEFT JOIN ({DIRECTOR_CREDIBILITY_SQL}) USING (person_id, person_name)
    WHERE credit_role = 'director' GROUP BY movie_id
)
SELECT row_id, movie_id, cast_mean_credibility, cast_max_credibility, cast_actors_with_score,
       director_mean_credibility, director_max_credibility, directors_with_score, actors
FROM ({LISTED_MOVIES_SQL}) LEFT JOIN ids ON title_key = lower({trim("title")}) AND release_year = year(release_day)
LEFT JOIN casts USING (movie_id) LEFT JOIN directors USING (movie_id)
"""

VOTE_WEIGHTED_RATINGS_SQL = f"""
SELECT credit_role, person_id, count(*) AS movie_count, sum(vote_count) AS total_votes,
       CASE WHEN total_votes > 0 THEN sum(vote_average * vote_count) / total_votes END AS weighted_rating
FROM {_PAIRS} GROUP BY credit_role, person_id
"""

POINT_IN_TIME_CREDIBILITY_SQL = f"""
WITH pairs AS (SELECT * FROM ({CREDIT_ROWS_SQL}) JOIN ({CATALOG_RESULTS_SQL}) USING (movie_id)),
releases AS (SELECT DISTINCT credit_role, person_id, movie_id, release_day FROM pairs)
SELECT r.*, count(revenue) AS prior_count, CASE WHEN count(revenue) >= 3 THEN {_SCORE} END AS credibility_score
FROM releases r LEFT JOIN pairs p
    ON p.credit_role = r.credit_role AND p.person_id = r.person_id AND p.release_day < r.release_day
GROUP BY r.credit_role, r.person_id, r.movie_id, r.release_day
"""

_NO_ACTORS = f"coalesce({trim('actors')}, '') = ''"

MISSING_CAST_REPORT_SQL = f"""
SELECT count(*) AS total_movies, count(*) FILTER ({_NO_ACTORS}) AS missing_count,
       ((2000 * missing_count + total_movies) // (2 * nullif(total_movies, 0))) / 1000 AS missing_share
FROM ({MOVIE_CREDIBILITY_SQL})
"""

MISSING_CAST_BACKFILL_SQL = f"""
WITH gaps AS (SELECT row_id FROM ({MOVIE_CREDIBILITY_SQL}) GROUP BY row_id HAVING bool_and({_NO_ACTORS})),
principals AS (
    SELECT tconst, string_agg(DISTINCT primary_name, ', ' ORDER BY primary_name) AS billed
    FROM title_principals JOIN name_basics USING (nconst)
    WHERE category IN ('actor', 'actress') AND {marker_to_null("primary_name")} IS NOT NULL GROUP BY tconst
), graph AS (
    SELECT tconst, string_agg(DISTINCT actor, ', ' ORDER BY actor) AS bound
    FROM (SELECT request_key AS tconst, unnest({binding_values("actorLabel")}) AS actor
          FROM {latest_json("graph_facts")})
    GROUP BY tconst
)
SELECT row_id, tconst, coalesce(billed, bound) AS actors,
       CASE WHEN billed IS NOT NULL THEN 'principals' WHEN bound IS NOT NULL THEN 'graph' END AS cast_source
FROM gaps JOIN ({MATCHED_MOVIES_SQL}) USING (row_id) LEFT JOIN principals USING (tconst) LEFT JOIN graph USING (tconst)
"""

CREW_PRIOR_GROSS_SQL = f"""
WITH credits AS (SELECT * FROM ({MATCHED_MOVIES_SQL}) JOIN ({CREW_MEMBERS_SQL}) USING (tconst)),
means AS (
    SELECT this.row_id, job, avg(other.worldwide_gross) AS mean_gross
    FROM credits this JOIN credits other USING (job, nconst)
    WHERE other.release_day < this.release_day GROUP BY this.row_id, job, nconst
)
SELECT row_id, list_avg(list_sort(list(mean_gross) FILTER (job = 'director'))) AS director_prior_gross,
       list_avg(list_sort(list(mean_gross) FILTER (job = 'writer'))) AS writer_prior_gross
FROM movie_budgets LEFT JOIN means USING (row_id) GROUP BY row_id
"""
