"""DuckDB SQL equivalents of the master table, feature and rule jobs. Fitted models have no SQL equivalent."""

from marquee.plans.people.sql import CREW_PRIOR_GROSS_SQL
from marquee.plans.signals.sql import PRERELEASE_INTEREST_SQL
from marquee.plans.sql import LISTED_MOVIES_SQL, items, safe_ln, trim
from marquee.plans.titles.sql import BUDGET_TITLE_MATCH_SQL


def _trim_to_null(*columns: str) -> str:
    return ", ".join(f"nullif({trim(column)}, '') AS {column}" for column in columns)


CLEANED_MOVIES_SQL = f"""
SELECT row_id, {_trim_to_null("title")}, release_day, year(release_day)::INTEGER AS release_year,
       month(release_day)::INTEGER AS release_month, budget, worldwide_gross,
       CASE WHEN budget > 0 THEN (worldwide_gross::DOUBLE - budget) / budget END AS roi,
       CASE WHEN runtime_minutes > 0 THEN runtime_minutes END AS runtime_minutes,
       {_trim_to_null("genre", "creative_type", "franchise", "production_companies", "production_countries", "languages")},
       CASE WHEN budget > 0 THEN (worldwide_gross >= 2 * budget::HUGEINT)::INTEGER END AS success_class
FROM ({LISTED_MOVIES_SQL})
"""

MOVIE_MASTER_TABLE_SQL = f"""
SELECT m.* EXCLUDE (success_class), director_names, writer_names, interest_average, success_class
FROM ({CLEANED_MOVIES_SQL}) m JOIN ({BUDGET_TITLE_MATCH_SQL}) USING (row_id)
LEFT JOIN ({PRERELEASE_INTEREST_SQL}) USING (row_id)
"""

PRIMARY_GENRE = f"coalesce({items('genre')}[1], 'Unknown')"
SPLIT = """CASE WHEN success_class IS NULL THEN NULL
    WHEN left(md5(row_id::VARCHAR), 4) < '4ccd' THEN 'test' ELSE 'train' END"""

RUNTIME_IMPUTE_CAP_SQL = f"""
WITH filled AS (
    SELECT row_id, runtime_minutes AS runtime_original,
           coalesce(runtime_minutes, median(runtime_minutes::DOUBLE) OVER (PARTITION BY {PRIMARY_GENRE}),
                    median(runtime_minutes::DOUBLE) OVER ()) AS runtime_filled
    FROM ({CLEANED_MOVIES_SQL})
), spread AS (
    SELECT *, quantile_cont(runtime_filled, 0.25) OVER () AS q1, quantile_cont(runtime_filled, 0.75) OVER () AS q3
    FROM filled
)
SELECT * EXCLUDE (q1, q3), least(greatest(runtime_filled, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS runtime_capped
FROM spread
"""

CATEGORY_ENCODINGS_SQL = f"""
WITH categories AS (
    SELECT row_id, coalesce(nullif({items("genre")}, []), ['Unknown']) AS genres,
           coalesce(creative_type, 'Unknown') AS creative
    FROM ({CLEANED_MOVIES_SQL})
), known AS (
    SELECT *, (SELECT list(DISTINCT one ORDER BY one) FROM (SELECT unnest(genres) AS one FROM categories)) AS all_genres
    FROM categories
)
SELECT row_id, genres[1] AS primary_genre,
       (dense_rank() OVER (ORDER BY genres[1]) - 1)::INTEGER AS primary_genre_encoded,
       (dense_rank() OVER (ORDER BY creative) - 1)::INTEGER AS creative_type_encoded,
       [list_contains(genres, one)::INTEGER FOR one IN all_genres] AS genre_flags
FROM known
"""

TRACKED_MOVIES_SQL = f"SELECT * FROM ({MOVIE_MASTER_TABLE_SQL}) JOIN ({CREW_PRIOR_GROSS_SQL}) USING (row_id)"

HIT_FEATURES_SQL = f"""
SELECT row_id, {SPLIT} AS split, success_class, release_year, release_month,
       {safe_ln("budget")} AS log_budget, {safe_ln("1 + worldwide_gross::DOUBLE")} AS log_worldwide_gross,
       {safe_ln("1 + interest_average")} AS log_interest,
       {safe_ln("1 + director_prior_gross")} AS director_avg_gross,
       {safe_ln("1 + writer_prior_gross")} AS writer_avg_gross, runtime_capped AS runtime_minutes,
       if(release_month BETWEEN 5 AND 8, 1, 0) AS is_summer_release,
       if(release_month >= 11, 1, 0) AS is_holiday_release,
       if(franchise IS NULL, 0, 1) AS is_franchise,
       list_contains({items("languages")}, 'English')::INTEGER AS is_english,
       len({items("genre")})::INTEGER AS genre_count, len({items("production_countries")})::INTEGER AS country_count,
       len({items("languages")})::INTEGER AS language_count,
       len({items("production_companies")})::INTEGER AS num_production_companies,
       creative_type_encoded, primary_genre_encoded, genre_flags
FROM ({TRACKED_MOVIES_SQL})
JOIN ({RUNTIME_IMPUTE_CAP_SQL}) USING (row_id) JOIN ({CATEGORY_ENCODINGS_SQL}) USING (row_id)
"""

RULE_SCORES_SQL = f"""
SELECT row_id,
       2 * coalesce(budget / 1e8, 0) + 1.5 * coalesce(director_prior_gross / 1e8, 0)
           + coalesce(writer_prior_gross / 1e8, 0)
           + 0.5 * coalesce(interest_average, 0) / 50 + if(franchise IS NULL, 0, 1.5)
           + if(release_month BETWEEN 5 AND 8, 0.8, 0) + if(release_month >= 11, 0.6, 0)
           + if(list_has_any({items("genre")}, ['Action', 'Adventure']), 0.5, 0) AS score,
       (round(score, 6) > 5)::INTEGER AS predicted_class,
       least(greatest(0.5 + 0.1 * (score - 5), 0.05), 0.95) AS hit_probability,
       150 * hit_probability - 30 * (1 - hit_probability) AS expected_roi
FROM ({TRACKED_MOVIES_SQL})
"""

RULE_THRESHOLD_CURVES_SQL = f"""
WITH scored AS (
    SELECT success_class, round(hit_probability, 6) AS probability
    FROM ({RULE_SCORES_SQL}) JOIN ({CLEANED_MOVIES_SQL}) USING (row_id)
), counts AS (
    SELECT pct::INTEGER AS threshold_pct,
           (SELECT count(*) FROM scored WHERE success_class = 1 AND probability >= pct / 100) AS tp,
           (SELECT count(*) FROM scored WHERE success_class = 0 AND probability >= pct / 100) AS fp,
           (SELECT count(*) FROM scored WHERE success_class = 1 AND probability < pct / 100) AS fn,
           (SELECT count(*) FROM scored WHERE success_class = 0 AND probability < pct / 100) AS tn
    FROM range(101) AS thresholds(pct)
)
SELECT *, tp / nullif(tp + fn, 0) AS true_positive_rate, fp / nullif(fp + tn, 0) AS false_positive_rate,
       tp / nullif(tp + fp, 0) AS hit_precision, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       ((tp + fn) * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
           + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)
       ) / nullif(tp + fp + fn + tn, 0) AS weighted_f1
FROM counts
"""
