"""Tests for the skew-aware operators: joins, top-k ranking and running totals."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from wordheft import settings
from wordheft.operators.counting import join_doc_freq
from wordheft.operators.joins import skew_aware_join
from wordheft.operators.ordering import top_k, with_running_totals

ROWS = [(n, key) for n, key in enumerate(["hot"] * 90 + [None] * 30 + ["stray"] * 30)]
ROWS += [(1000 + n, f"key{n % 70}") for n in range(120)]
KEY_COUNTS = Counter(key for _, key in ROWS)
LOOKUP_ROWS = [
    (key, load, 1) for key, load in KEY_COUNTS.items() if key not in ("stray", "key1")
]
LOOKUP_ROWS += [("hot", 90, 2), ("key2", 2, 2), ("unused", 0, 1)]


@pytest.fixture
def unaided(spark):
    """Disable auto-broadcast and AQE coalescing so partition sizes reflect the operator's own plan."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings.preferring(spark, overrides):
        yield


def max_partition_rows(df) -> int:
    return max(
        Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist()).values()
    )


def nested_loop_join(how: str) -> Counter:
    joined = Counter()
    for row in ROWS:
        matches = [
            lookup_row[1:] for lookup_row in LOOKUP_ROWS if lookup_row[0] == row[1]
        ]
        right_values_by_join_type = {
            "inner": matches,
            "left": matches or [(None, None)],
            "left_semi": [()] if matches else [],
            "left_anti": [] if matches else [()],
        }
        joined.update(
            row + right_values for right_values in right_values_by_join_type[how]
        )
    return joined


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "hints"),
    [
        ("1000000", {}),
        ("400", {}),
        ("0", {}),
        ("400", {"load": "load"}),
        ("400", {"load": "guess", "load_is_guess": True}),
    ],
    ids=["broadcast", "salted", "no_room", "head_and_tail", "bad_guess"],
)
def test_all_join_strategies_match_nested_loop_join(spark, limit, hints, how):
    left_df = spark.createDataFrame(ROWS, "id long, key string")
    lookup_df = spark.createDataFrame(
        LOOKUP_ROWS, "key string, load long, version long"
    )
    lookup_df = lookup_df.withColumn(
        "guess", when(lookup_df.key == "key5", 99).otherwise(1)
    )
    with settings.preferring(
        spark, {settings.BROADCAST_BYTES: limit, settings.ROWS_PER_TASK: "9"}
    ):
        joined_df = skew_aware_join(left_df, lookup_df, ["key"], how, **hints).drop(
            "guess"
        )
    assert Counter(map(tuple, joined_df.collect())) == nested_loop_join(how)


@pytest.mark.parametrize("load", [None, "count"])
def test_hot_key_is_spread_across_partitions(spark, unaided, load):
    skewed_df = spark.range(20_000, numPartitions=8).withColumn(
        "key", col("id") % 2 * col("id")
    )
    limits = {settings.BROADCAST_BYTES: "1000", settings.ROWS_PER_TASK: "100"}
    with settings.preferring(spark, limits):
        joined_df = skew_aware_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], load=load
        )
    assert joined_df.count() == 20_000
    assert max_partition_rows(joined_df) < 4_000


def test_hot_word_with_underestimated_doc_freq_is_spread_across_partitions(
    spark, unaided
):
    counts_df = spark.range(20_000, numPartitions=8).withColumn(
        "word", col("id") % 2 * col("id")
    )
    vocabulary_df = counts_df.select("word", lit(1).alias("doc_freq")).distinct()
    limits = {settings.BROADCAST_BYTES: "1000", settings.ROWS_PER_TASK: "100"}
    with settings.preferring(spark, limits):
        joined_df = join_doc_freq(counts_df, vocabulary_df, is_foreign=True)
    assert max_partition_rows(joined_df) < 4_000


def test_both_hot_key_broadcasts_share_the_size_limit(spark, unaided):
    lookup_df = spark.range(1000).selectExpr(
        "id AS key", "shiftleft(1L, int(id DIV 100)) AS load"
    )
    left_df = spark.range(1000, numPartitions=1).toDF("key")
    row_bytes, limit = 24, 10_000
    with settings.preferring(spark, {settings.BROADCAST_BYTES: str(limit)}):
        joined_df = skew_aware_join(left_df, lookup_df, ["key"], load="load")
    # Rows with broadcast keys are not shuffled, so they all stay in the first partition.
    partition_sizes = Counter(
        joined_df.select(spark_partition_id()).toArrow()[0].to_pylist()
    )
    assert partition_sizes.total() == 1000
    assert 0 < 2 * partition_sizes[0] * row_bytes <= limit


def test_top_k_applies_group_limit_before_shuffle(spark, capsys):
    top_df = top_k(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    top_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert sorted(map(tuple, top_df.collect())) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]


def test_running_totals_continue_across_partitions(spark, unaided):
    group_col = when(col("id") % 10 == 0, col("id") % 70)
    df = spark.range(4000).withColumn("group", group_col)
    totals_df = with_running_totals(
        df, ["group"], [desc("id")], place=lit(1), sum=col("id")
    )
    rows = totals_df.collect()
    for group_key in {row.group for row in rows}:
        group_rows = sorted(
            (row for row in rows if row.group == group_key), key=lambda row: -row.id
        )
        assert [row.place for row in group_rows] == list(range(1, len(group_rows) + 1))
        assert [row.sum for row in group_rows] == list(
            accumulate(row.id for row in group_rows)
        )
    assert len(rows) == 4000
    assert max_partition_rows(totals_df) < 1200
