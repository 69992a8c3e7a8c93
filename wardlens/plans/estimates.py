"""Sketches and samples for approximate results with bounded size and known error."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sha2,
    xxhash64,
)

from wardlens.datasets import Dataset
from wardlens.functions.text import pad_hospital_id
from wardlens.operators.columns import union_by_name
from wardlens.operators.ordering import with_running_count
from wardlens.plans.measures import MEASURE

# 2**14 registers: a sketch of about 16 kB at most, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a percentile is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_coverage_sketches(bronze: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Compute the exact row count and a mergeable HLL sketch of hospital ids per table and snapshot."""
    return (
        _rows_with_hospital_id(bronze)
        .groupBy("table_name", "snapshot_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("hospital_id"), SKETCH_PRECISION).alias(
                "hospitals"
            ),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hospitals per table and snapshot using only the sketches.

    Includes subtotals and a grand total, marked by a null `table_name`, `snapshot_date` or both.
    """
    aggregates = [
        expr("coalesce(sum(row_count), 0) AS row_count"),
        hll_sketch_estimate(hll_union_agg("hospitals")).alias("hospital_estimate"),
    ]
    keys = ["table_name", "snapshot_date"]
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        *aggregates
    )
    return union_by_name([subtotals, sketches.agg(*aggregates)])


def estimate_measure_percentiles(measures: DataFrame) -> DataFrame:
    """Estimate percentiles per measure across all snapshots. Each estimate is an observed score."""
    estimates = percentile_approx(
        "score", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        measures.filter("score IS NOT NULL")
        .groupBy(MEASURE)
        .agg(count("*").alias("score_count"), estimates.alias("estimates"))
        .selectExpr(
            *MEASURE,
            "score_count",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def find_heavy_hitters(
    bronze: Mapping[Dataset, DataFrame], min_share: float = 0.02
) -> DataFrame:
    """Find ids with at least `min_share` of a table's rows, such as an id shared by many sites.

    Each task keeps one sketch per table, so the long tail of ids is never shuffled. An id's share
    is never underestimated, and is overestimated by less than `min_share / 20`.
    """
    top_k_expr = f"approx_top_k(hospital_id, {math.ceil(2 / min_share)}, {math.ceil(100 / min_share)})"
    return (
        _rows_with_hospital_id(bronze)
        .groupBy("table_name")
        .agg(expr(top_k_expr).alias("commonest"), count("*").alias("table_rows"))
        .selectExpr(
            "table_name",
            "inline(commonest) AS (hospital_id, row_estimate)",
            "table_rows",
        )
        .filter(col("row_estimate") / col("table_rows") >= min_share)
    )


def draw_audit_sample(dimension: DataFrame, one_in_n: int, salt: str) -> DataFrame:
    """Draw a sample of hospitals stratified by state and type, with sampling weights.

    Selects one in every `one_in_n` hospitals, and at least one per stratum. Hospitals are ordered
    by the SHA-256 digest of `<salt>:<hospital_id>`, so the sample is reproducible.
    """
    stratum_keys = ["state", "hospital_type"]
    hashed_hospitals = dimension.select(
        "hospital_id",
        *stratum_keys,
        sha2(concat(lit(f"{salt}:"), "hospital_id"), 256).alias("ticket"),
        lit(1).alias("hospitals"),
    )
    return (
        with_running_count(hashed_hospitals, stratum_keys, "ticket", "hospitals")
        .withColumn("quota", ceil(col("total") / one_in_n))
        .filter("below < quota")
        .selectExpr(
            "hospital_id",
            *stratum_keys,
            "total AS stratum_size",
            "total / quota AS weight",
        )
    )


def _rows_with_hospital_id(bronze: Mapping[Dataset, DataFrame]) -> DataFrame:
    rows = union_by_name(
        table.selectExpr(
            f"'{dataset.extract_name}' AS table_name", "snapshot_date", "facility_id"
        )
        for dataset, table in bronze.items()
    )
    return rows.filter("facility_id IS NOT NULL").withColumn(
        "hospital_id", pad_hospital_id("facility_id")
    )
