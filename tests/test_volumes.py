"""Tests for shuffle volume and partition sizes. All data is synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from tests.comparison import assert_same_rows, get_query_plan
from tests.made_up import (
    APRIL,
    JANUARY,
    bronze_table,
    make_score_row,
    list_parquet_files,
)
from wardlens.datasets import SPENDING
from wardlens.operators.dedupe import first_values, top_per_key
from wardlens.operators.skew import BROADCAST_LIMIT_KEY, reduce_hot_keys
from wardlens.plans import audits, benchmarks, layers, silver
from wardlens.sources.bronze import BronzeLayer
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import TableLayout

HOSPITAL_COUNT = 5000
REPEAT_COUNT = 50


@pytest.fixture(autouse=True)
def fixed_plans(configure, as_on_a_cluster):
    configure({"spark.sql.adaptive.enabled": "false"})


@pytest.fixture
def spending(spark) -> DataFrame:
    """One row per hospital, plus duplicates of the first few, two null IDs and one null measure."""
    rows = [
        *(make_score_row(f"{n:06}", JANUARY, "M", "1") for n in range(HOSPITAL_COUNT)),
        *(make_score_row(f" {n}", JANUARY, "M", "2") for n in range(REPEAT_COUNT)),
        make_score_row(None, JANUARY, "M", "3"),
        make_score_row(None, JANUARY, "M", "4"),
        make_score_row("1", JANUARY, None, "5"),
    ]
    return spark.createDataFrame(bronze_table(SPENDING, rows))


def collect_shuffles(df: DataFrame) -> list:
    """Execute the DataFrame and return the shuffle exchanges in its physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [node for node in nodes if node.nodeName() == "Exchange"]


def count_shuffled_rows(df: DataFrame) -> int:
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in collect_shuffles(df)
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_cleaning_shuffles_few_rows_beyond_duplicates(spending):
    assert (
        0
        < count_shuffled_rows(silver.clean_measures(spending, SPENDING))
        < HOSPITAL_COUNT / 10
    )


@pytest.mark.parametrize("limit", ["0", "128", "1000000"])
def test_cleaning_keeps_first_row_per_key_for_any_broadcast_limit(
    configure, spending, limit
):
    configure({BROADCAST_LIMIT_KEY: limit})
    expected = [(f"{n:06}", 1.0) for n in range(HOSPITAL_COUNT)] + [(None, 3.0)]
    cleaned_df = silver.clean_measures(spending, SPENDING)
    assert cleaned_df.columns == silver.cast_measures(spending, SPENDING).columns
    assert_same_rows(cleaned_df.select("hospital_id", "score"), expected)


def test_bronze_is_read_in_small_partitions_regardless_of_core_count(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.minPartitionNum": "1"})
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    source_df = spark.range(200_000).selectExpr(
        "id AS source_row", "sha2(string(id), 512) AS note"
    )
    source_df.repartition(12).write.parquet(
        f"{tmp_path}/{SPENDING.extract_name}.parquet"
    )
    bronze_df = BronzeLayer(spark, str(tmp_path)).rows(SPENDING)
    partition_sizes = get_partition_sizes(bronze_df)
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 70_000
    assert bronze_df.sparkSession is spark
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


def test_reduces_only_hot_keys_without_shuffling_other_rows(spark):
    df = spark.range(41_000, numPartitions=4).selectExpr(
        "id", "CASE WHEN id < 1000 THEN id % 500 WHEN id % 2 = 0 THEN -1 END AS key"
    )
    counts_df = materialize(df.groupBy("key").count(), "sizes")
    reduced_df = reduce_hot_keys(
        df, counts_df, ["key"], lambda hot_df: first_values(hot_df, ["key"], "id")
    )
    assert count_shuffled_rows(reduced_df) == 2 * 4
    assert_same_rows(
        reduced_df, [*((n, n % 500) for n in range(1000)), (1000, -1), (1001, None)]
    )


def test_rejection_shuffles_few_rows_when_duplicates_exceed_broadcast_limit(
    configure, spending
):
    configure({BROADCAST_LIMIT_KEY: "1000"})
    rejected_df = audits.find_rejected_rows(spending, SPENDING)
    assert count_shuffled_rows(rejected_df) < HOSPITAL_COUNT / 3
    null_key_offset = HOSPITAL_COUNT + REPEAT_COUNT
    expected = [
        *((HOSPITAL_COUNT + n, "repeated_key", n) for n in range(1, REPEAT_COUNT + 1)),
        (null_key_offset + 2, "repeated_key", null_key_offset + 1),
        (null_key_offset + 3, "null_measure_id", None),
    ]
    assert rejected_df.columns == [
        *spending.columns,
        "hospital_id",
        "kept_source_row",
        "reason",
    ]
    assert_same_rows(
        rejected_df.select("source_row", "reason", "kept_source_row"), expected
    )


def test_rankings_are_sorted_in_small_partitions_on_single_core(
    spark, configure, monkeypatch
):
    configure({"spark.sql.files.minPartitionNum": "1"})
    original_conf = spark.conf.getAll
    partition_sizes = []

    def top_per_key_spy(df: DataFrame, *args) -> DataFrame:
        partition_sizes.extend(get_partition_sizes(df))
        return top_per_key(df, *args)

    monkeypatch.setattr(benchmarks, "top_per_key", top_per_key_spy)
    measures_df = spark.range(200_000, numPartitions=12).selectExpr(
        "'spending' AS domain",
        "sha2(string(id), 512) AS hospital_id",
        "'M' AS measure_id",
        f"'{JANUARY}' AS snapshot_date",
        "double(id % 2) AS score",
    )
    ranked_df = benchmarks.find_strengths_and_weaknesses(measures_df, lit(True))
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 70_000
    expected = [("weakness", 0.25, 100_000), ("strength", 0.75, 100_000)]
    assert_same_rows(ranked_df.groupBy("side", "standing").count(), expected)
    assert spark.conf.getAll == original_conf
