"""DuckDB SQL reference queries for the title jobs."""

from marquee.plans.sql import LISTED_MOVIES_SQL, parse_integer, trim, marker_to_null

US_MOVIE_CATALOG_SQL = f"""
SELECT b.tconst, {marker_to_null("b.primary_title")} AS primary_title, {parse_integer("b.start_year")} AS start_year,
       {marker_to_null("a.title")} AS us_title, {marker_to_null("a.is_original_title")} AS is_original_title
FROM title_basics b JOIN title_akas a ON a.title_id = b.tconst AND a.region_code = 'US'
WHERE b.title_type = 'movie' AND {parse_integer("b.start_year")} BETWEEN 2015 AND 2025
QUALIFY row_number() OVER (PARTITION BY b.tconst ORDER BY a.seq_no) = 1
"""

RATING_LABEL_DATASET_SQL = f"""
WITH leads AS (
    SELECT tconst, array_to_string(list(nconst ORDER BY seq_no)[:3], ',') AS actors
    FROM title_principals WHERE category IN ('actor', 'actress') GROUP BY tconst
), movies AS (
    SELECT tconst, {marker_to_null("primary_title")} AS primary_title, {parse_integer("start_year")} AS start_year,
           {parse_integer("runtime_minutes")} AS runtime_minutes, {marker_to_null("genres")} AS genres, average_rating, num_votes
    FROM title_basics WHERE title_type = 'movie'
)
SELECT movies.*,
       CASE WHEN num_votes > 10000 AND average_rating >= 7 THEN 'Hit'
            WHEN num_votes < 1000 OR average_rating < 5 THEN 'Flop' ELSE 'Average' END AS target,
       {marker_to_null("directors")} AS directors, actors
FROM movies LEFT JOIN title_crew USING (tconst) LEFT JOIN leads USING (tconst)
WHERE start_year IS NOT NULL AND runtime_minutes IS NOT NULL AND NOT isnan(average_rating) AND num_votes IS NOT NULL
"""

CREW_MEMBERS_SQL = f"""
SELECT DISTINCT * FROM (
    SELECT tconst, 'director' AS job, unnest(string_split({marker_to_null("directors")}, ',')) AS nconst FROM title_crew
    UNION ALL
    SELECT tconst, 'writer', unnest(string_split({marker_to_null("writers")}, ',')) FROM title_crew
) WHERE nconst <> ''
"""

CREW_DIRECTORY_SQL = f"""
SELECT nconst, {marker_to_null("any_value(primary_name)")} AS primary_name,
       count(*) FILTER (job = 'director') AS directed_count, count(*) FILTER (job = 'writer') AS written_count
FROM ({CREW_MEMBERS_SQL}) JOIN title_basics USING (tconst) LEFT JOIN name_basics USING (nconst)
WHERE title_type = 'movie' GROUP BY nconst
"""

MATCHED_MOVIES_SQL = f"""
WITH listed AS ({LISTED_MOVIES_SQL}),
candidates AS (
    SELECT row_id, tconst, {parse_integer("start_year")} AS matched_year,
           abs(matched_year::BIGINT - year(release_day)) AS distance
    FROM listed JOIN title_basics ON lower({trim("title")}) = lower({trim(marker_to_null("primary_title"))})
    WHERE title_type = 'movie'
), best AS (
    SELECT row_id, tconst, matched_year FROM candidates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance NULLS LAST, tconst) = 1
        AND (distance IS NOT NULL OR count(*) OVER (PARTITION BY row_id) = 1)
)
SELECT * FROM listed LEFT JOIN best USING (row_id)
"""


def _resolve_crew_names(column: str) -> str:
    return f"""(
        SELECT tconst, string_agg(coalesce({marker_to_null("primary_name")}, nconst), ',' ORDER BY place) AS joined
        FROM (SELECT tconst, unnest(ids) AS nconst, generate_subscripts(ids, 1) AS place
              FROM (SELECT tconst, string_split({marker_to_null(column)}, ',') AS ids FROM title_crew))
        LEFT JOIN name_basics USING (nconst) GROUP BY tconst)"""


CREW_NAMES_SQL = f"""
SELECT tconst, d.joined AS director_names, w.joined AS writer_names
FROM {_resolve_crew_names("directors")} d FULL JOIN {_resolve_crew_names("writers")} w USING (tconst)
"""

BUDGET_TITLE_MATCH_SQL = f"""
SELECT row_id, tconst, matched_year, director_names, writer_names
FROM ({MATCHED_MOVIES_SQL}) LEFT JOIN ({CREW_NAMES_SQL}) USING (tconst)
"""
