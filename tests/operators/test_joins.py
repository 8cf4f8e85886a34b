"""Tests for lookup joins, nearest-year matching, array element mapping and time windows."""

from datetime import date, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from marquee.operators.joins import lookup_join
from marquee.operators.lists import map_array_elements
from marquee.operators.matching import match_nearest_year
from marquee.operators.small_tables import create_small_df
from marquee.operators.time_windows import compute_prior_totals, with_window_aggregates
from tests.support.compare import index_by_key


def test_null_join_keys_do_not_match(spark):
    df = create_small_df(spark, [(1, "a"), (2, None), (3, "")], "id int, key string")
    lookup_df = create_small_df(
        spark, [("a", "found"), (None, "wrong")], "key string, value string"
    )
    assert index_by_key(lookup_join(df, lookup_df, "key"), "id", "value") == {
        1: "found",
        2: None,
        3: None,
    }


def test_skew_join_optimization_applies_with_aggregated_lookup_table(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    joined_df = lookup_join(df, lookup_df, "key").agg(F.sum("count"), F.max("text"))
    assert joined_df.collect()[0][0] == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_nearest_year_match(spark):
    candidates = [
        ("remade", 1990, "t3"),
        ("remade", 2010, "t2"),
        ("remade", 2010, "t4"),
        ("remade", None, "t1"),
        ("lone", None, "t5"),
        ("twins", None, "t6"),
        ("twins", None, "t7"),
        (None, 2000, "t8"),
    ]
    expected = {
        ("remade", 1991): "t3",
        ("remade", 2000): "t2",
        ("remade", None): None,
        ("lone", None): "t5",
        ("twins", 2000): None,
        (None, 2000): None,
        ("unheard of", 2000): None,
    }
    df = create_small_df(spark, expected, "title string, released int")
    candidates_df = create_small_df(
        spark, candidates, "name string, year int, id string"
    )
    matched_df = match_nearest_year(
        df, col("title"), col("released"), candidates_df
    ).select(*df.columns, "match.id")
    assert {
        (title, year): match_id for title, year, match_id in matched_df.collect()
    } == expected


def test_nearest_year_match_avoids_many_to_many_join_explosion(spark):
    df = spark.range(200_000).selectExpr("int(2000 + id % 5) AS released")
    candidates_df = spark.range(200_000).selectExpr(
        "'same' AS name", "int(2000 + id % 10) AS year", "id"
    )
    matched_df = match_nearest_year(df, lit("same"), col("released"), candidates_df)
    assert index_by_key(
        matched_df.groupBy("match.id").count(), "id", "count"
    ) == dict.fromkeys(range(5), 40_000)


def test_array_mapping_preserves_order_duplicates_and_rows(spark):
    rows = [
        (1, "x", ["b", "?", "a", "b"], ["a"]),
        (2, None, None, []),
        (3, "z", [], ["b"]),
    ]
    df = create_small_df(
        spark, rows, "id int, other string, left array<string>, right array<string>"
    )
    names_df = create_small_df(
        spark, [("a", "Ann"), ("b", "Bo")], "element string, name string"
    )
    mapped_df = map_array_elements(
        df, "id", ["left", "right"], names_df, coalesce("name", "element")
    )
    expected = [
        (1, "x", ["Bo", "?", "Ann", "Bo"], ["Ann"]),
        (2, None, [], []),
        (3, "z", [], ["Bo"]),
    ]
    assert sorted(mapped_df.collect()) == expected


def test_window_bounds_are_inclusive_for_any_end_date(spark):
    days = [date(1969, 12, 10) + timedelta(offset) for offset in range(40)]
    events_df = create_small_df(
        spark,
        [("k", day, 2**n) for n, day in enumerate(days)],
        "key string, day date, v bigint",
    )
    df = create_small_df(
        spark,
        [(n, "k", day) for n, day in enumerate([*days, None])],
        "id int, key string, end date",
    )
    sums_df = with_window_aggregates(
        df, "key", "end", 6, events_df, "day", {"total": F.sum("v")}
    )
    expected = {
        offset: 2 ** (offset + 1) - 2 ** max(offset - 6, 0) for offset in range(40)
    }
    assert index_by_key(sums_df, "id", "total") == expected | {40: 0}


def test_prior_totals_exclude_current_day(spark):
    amounts = [("a", 1, 1), ("a", 2, 10), ("a", 2, 100), ("a", 5, 7), ("b", 9, 3)]
    df = create_small_df(spark, amounts, "k string, d int, v int")
    totals_df = compute_prior_totals(df, ["k"], "d", {"before": col("v")})
    assert index_by_key(totals_df, "d", "before") == {1: None, 2: 1, 5: 111, 9: None}
