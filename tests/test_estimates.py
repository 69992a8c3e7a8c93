"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest

from tests.comparison import rows_of, fetch_sql_rows
from wardlens.datasets import SPENDING
from wardlens.plans import estimates
from wardlens.queries import data_quality


@pytest.fixture(params=["large_sample", "odd", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_coverage_is_within_five_percent_or_two_hospitals(spark, tables):
    exact = fetch_sql_rows(
        tables,
        """SELECT table_name, snapshot_date, count(*), count(DISTINCT hospital_id)
           FROM bronze_origins WHERE table_name <> 'bronze_hospitals' AND hospital_id IS NOT NULL
           GROUP BY CUBE (table_name, snapshot_date)""",
    )
    actual = rows_of(data_quality.approx_hospital_coverage(spark, tables))
    estimated = {row[:3]: row[3] for row in actual}
    assert len(actual) == len(exact)
    for *group, hospital_count in exact:
        assert abs(estimated[*group] - hospital_count) <= max(2, 0.05 * hospital_count)


def test_finds_all_heavy_hitters_and_excludes_infrequent_ids(spark, tables):
    exact = fetch_sql_rows(
        tables,
        """SELECT table_name, hospital_id, count(*), sum(count(*)) OVER (PARTITION BY table_name)
           FROM bronze_origins WHERE hospital_id IS NOT NULL GROUP BY table_name, hospital_id""",
    )
    heavy_hitters = rows_of(data_quality.approx_heavy_facilities(spark, tables))
    actual = {row[:2]: row[2:] for row in heavy_hitters}
    for table, hospital, row_count, total in exact:
        if (table, hospital) in actual:
            estimate, table_rows = actual.pop((table, hospital))
            assert table_rows == total and row_count >= 0.01 * total
            assert abs(estimate - row_count) <= 0.005 * total
        else:
            assert row_count < 0.02 * total
    assert not actual


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = (
        "CASE id % 100 WHEN 0 THEN 'spread' WHEN 50 THEN 'spread' ELSE string(id) END"
    )
    df = spark.range(400_000, numPartitions=4).selectExpr(
        f"if(id < 30000 AND id % 50 > 0, 'clumped', {id_expr}) AS facility_id",
        "'2024-01-01' AS snapshot_date",
    )
    heavy_hitters_df = estimates.find_heavy_hitters({SPENDING: df})
    actual = dict(rows_of(heavy_hitters_df.select("hospital_id", "row_estimate")))
    assert actual == pytest.approx({"spread": 8000, "clumped": 29_400}, abs=400)
