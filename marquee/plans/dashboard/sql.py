"""Expected output of the dashboard jobs as DuckDB SQL."""

from collections.abc import Iterable

from marquee.plans.hits.sql import (
    CLEANED_MOVIES_SQL,
    HIT_FEATURES_SQL,
    MOVIE_MASTER_TABLE_SQL,
    PRIMARY_GENRE,
    SPLIT,
    TRACKED_MOVIES_SQL,
)


def _unpivot(table: str, columns: Iterable[str], value: str = "{}::DOUBLE") -> str:
    structs = ", ".join(
        f"{{'feature': '{column}', 'amount': {value.format(column)}}}"
        for column in columns
    )
    return f"(SELECT row_id, success_class, unnest([{structs}], recursive := true) FROM ({table}))"


def _unnest_column_names(columns: Iterable[str], name: str = "feature") -> str:
    return f"(SELECT unnest({list(columns)}) AS {name})"


def _pearson(a: str, b: str) -> str:
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


_DESCRIPTIVE = """title release_day release_year release_month budget worldwide_gross roi runtime_minutes genre
    creative_type franchise production_companies production_countries languages director_names writer_names
    interest_average""".split()
_PRESENCE = _unpivot(MOVIE_MASTER_TABLE_SQL, _DESCRIPTIVE, "({} IS NOT NULL)::INTEGER")

MISSING_BY_FEATURE_SQL = f"""
SELECT feature, count(*) FILTER (amount = 0) AS missing_count,
       100 * missing_count / nullif(count(amount), 0) AS missing_percent,
       (row_number() OVER (ORDER BY missing_count DESC, feature))::INTEGER AS feature_rank
FROM {_unnest_column_names(_DESCRIPTIVE)} LEFT JOIN {_PRESENCE} USING (feature) GROUP BY feature
"""

COMPLETENESS_MATRIX_SQL = f"""
SELECT row_id, feature, dense_rank() OVER (ORDER BY row_id) - 1 AS movie_index, amount AS is_present
FROM {_PRESENCE} WHERE feature <> 'release_month'
"""

MISSING_PATTERNS_SQL = f"""
SELECT missing_columns, column_count, count(*) AS movie_count, count(*) / sum(count(*)) OVER () AS share FROM (
    SELECT coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (amount = 0), '') AS missing_columns,
           (count(*) FILTER (amount = 0))::INTEGER AS column_count
    FROM {_PRESENCE} GROUP BY row_id
) GROUP BY missing_columns, column_count
"""

BUDGETS_BY_YEAR_SQL = f"""
SELECT release_year, count(*) AS movie_count, count(known) AS budget_count, min(known) AS min_budget,
       quantile_cont(known::DOUBLE, 0.25) AS q1_budget, median(known::DOUBLE) AS median_budget,
       quantile_cont(known::DOUBLE, 0.75) AS q3_budget, max(known) AS max_budget, avg(known) AS mean_budget
FROM (SELECT release_year, CASE WHEN budget > 0 THEN budget END AS known FROM ({CLEANED_MOVIES_SQL}))
WHERE release_year IS NOT NULL GROUP BY release_year
"""

GENRE_ROI_SUMMARY_SQL = f"""
SELECT {PRIMARY_GENRE} AS primary_genre, count(*) AS movie_count, avg(budget) AS mean_budget,
       avg(worldwide_gross) AS mean_gross, avg(roi) AS mean_roi, median(roi) AS median_roi,
       avg(success_class) AS hit_rate
FROM ({CLEANED_MOVIES_SQL}) WHERE success_class IS NOT NULL GROUP BY primary_genre
"""

_SPREAD = ["budget", "worldwide_gross", "roi", "runtime_minutes", "interest_average"]

NUMERIC_OUTLIERS_SQL = f"""
WITH amounts AS (
    SELECT * FROM {_unnest_column_names(_SPREAD)} LEFT JOIN {_unpivot(MOVIE_MASTER_TABLE_SQL, _SPREAD)} USING (feature)
),
fences AS (
    SELECT feature, count(amount) AS value_count, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM amounts GROUP BY feature
)
SELECT fences.*, count(*) FILTER (amount < lower_fence) AS low_count,
       count(*) FILTER (amount > upper_fence) AS high_count
FROM fences JOIN amounts USING (feature) GROUP BY ALL
"""

_CORRELATED = [*_SPREAD, "release_year", "release_month"]

CORRELATION_MATRIX_SQL = f"""
WITH amounts AS (SELECT * FROM {_unpivot(MOVIE_MASTER_TABLE_SQL, _CORRELATED)} WHERE amount IS NOT NULL),
points AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.amount AS x, b.amount AS y
    FROM amounts a JOIN amounts b USING (row_id)
)
SELECT feature_a, feature_b, count(x) AS pair_count, {_pearson("x", "y")} AS correlation
FROM (SELECT feature_a, unnest({_CORRELATED}) AS feature_b FROM {_unnest_column_names(_CORRELATED, "feature_a")})
LEFT JOIN points USING (feature_a, feature_b) GROUP BY feature_a, feature_b
"""

_RAW = ["budget", "worldwide_gross", "roi", "interest_average"]
_DERIVED = """release_year release_month log_budget log_worldwide_gross log_interest director_avg_gross writer_avg_gross
    runtime_minutes is_summer_release is_holiday_release is_franchise is_english genre_count country_count
    language_count num_production_companies""".split()

TARGET_CORRELATIONS_SQL = f"""
WITH points AS (
    SELECT * FROM ({_unpivot(MOVIE_MASTER_TABLE_SQL, _RAW)} UNION ALL {_unpivot(HIT_FEATURES_SQL, _DERIVED)})
    WHERE amount IS NOT NULL AND success_class IS NOT NULL
)
SELECT feature, count(amount) AS pair_count, {_pearson("amount", "success_class")} AS correlation,
       (row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature))::INTEGER AS feature_rank
FROM {_unnest_column_names(_RAW + _DERIVED)} LEFT JOIN points USING (feature) GROUP BY feature
"""

CLASS_BALANCE_SQL = f"""
SELECT split, success_class, count(*) AS movie_count, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM (SELECT {SPLIT} AS split, success_class FROM ({CLEANED_MOVIES_SQL}))
WHERE success_class IS NOT NULL GROUP BY split, success_class
"""

_PLOTTED = ["log_budget", "log_interest", "release_year", "writer_avg_gross"]

PAIR_PLOT_SAMPLE_SQL = f"""
WITH amounts AS (
    SELECT * FROM {_unpivot(HIT_FEATURES_SQL, _PLOTTED)}
    WHERE success_class IS NOT NULL AND right(md5(row_id::VARCHAR), 2) < '1a'
)
SELECT row_id, x.feature AS feature_x, y.feature AS feature_y, x.amount AS value_x, y.amount AS value_y, x.success_class
FROM amounts x JOIN amounts y USING (row_id)
WHERE list_position({_PLOTTED}, x.feature) < list_position({_PLOTTED}, y.feature)
"""


def _bucket_by_median(column: str) -> str:
    median = f"median({column}::DOUBLE) OVER ()"
    return f"CASE WHEN {column} IS NULL THEN 'unknown' WHEN {column} > {median} THEN 'high' ELSE 'low' END"


HIT_RATE_BY_FACTOR_SQL = f"""
WITH graded AS (
    SELECT success_class, roi, [
        if(franchise IS NULL, 'no', 'yes'),
        CASE WHEN release_month IS NULL THEN 'unknown' WHEN release_month BETWEEN 5 AND 8 THEN 'summer'
             WHEN release_month >= 11 THEN 'holiday' ELSE 'other' END,
        {_bucket_by_median("budget")}, {_bucket_by_median("interest_average")},
        {_bucket_by_median("director_prior_gross")}, {_bucket_by_median("writer_prior_gross")}
    ] AS levels
    FROM ({TRACKED_MOVIES_SQL}) WHERE success_class IS NOT NULL
)
SELECT factor, factor_level, count(*) AS movie_count, avg(success_class) AS hit_rate, median(roi) AS median_roi FROM (
    SELECT *, unnest(['franchise', 'season', 'budget', 'interest', 'director', 'writer']) AS factor,
           unnest(levels) AS factor_level
    FROM graded
) GROUP BY factor, factor_level
"""

PUBLISHED_TABLES = {
    "movie_master_table": MOVIE_MASTER_TABLE_SQL,
    "budgets_by_year": BUDGETS_BY_YEAR_SQL,
    "completeness_matrix": COMPLETENESS_MATRIX_SQL,
    "missing_by_feature": MISSING_BY_FEATURE_SQL,
    "missing_patterns": MISSING_PATTERNS_SQL,
    "genre_roi_summary": GENRE_ROI_SUMMARY_SQL,
    "numeric_outliers": NUMERIC_OUTLIERS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "target_correlations": TARGET_CORRELATIONS_SQL,
}

DASHBOARD_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({statement})"
    for name, statement in PUBLISHED_TABLES.items()
)
