"""Tests that results stay correct when a heavily duplicated row triggers join salting."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, format_string

from skyledger.llm import exact_dedup, simhash
from skyledger.llm.sharding import assign_shards
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.operators.skew import MAX_GROUP_ROWS
from tests.support import assert_same_rows, get_executed_plan, settings

HOT, OTHERS = 2 * MAX_GROUP_ROWS, 2_000


@pytest.fixture
def docs(spark):
    ids = spark.range(0, HOT + OTHERS, 1, 8).selectExpr(
        f"least(id, {OTHERS}) AS doc_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield ids.withColumn("text", format_string("a%d b%d", "doc_id", "doc_id"))


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_copies])
def test_deduplicates_hot_key_to_one_row(docs, drop):
    deduplicated_df = drop(docs).select("doc_id")
    assert "salt" in get_executed_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, [(doc_id,) for doc_id in range(OTHERS + 1)])


def test_removes_repeated_passages_from_every_duplicate(docs):
    removal_counts = (
        remove_repeated_passages(docs, window=2).groupBy("n_removed").count()
    )
    assert "salt" in get_executed_plan(removal_counts)
    assert_same_rows(removal_counts, [(0, OTHERS), (2, HOT)])


def test_shards_stay_balanced_with_hot_key(docs):
    shards = (
        assign_shards(docs, 3)
        .groupBy("shard")
        .agg(count_distinct("slot"), F.max("slot"))
    )
    rows_per_shard = (HOT + OTHERS) // 3
    assert_same_rows(
        shards, [(shard, rows_per_shard, rows_per_shard - 1) for shard in range(3)]
    )
