"""Tests that every bronze query also works on tables written by the ingestion pipeline."""

import pytest

from tests.comparison import get_query_plan
from tests.made_up import write_tables
from tests.plain_loader import ReferenceLandingZone, build_bronze_records
from wardlens.datasets import QUALITY_DATASETS
from wardlens.queries.workspace import Inputs

# The results of these queries depend on ingestion timestamps or table schemas.
LOADER_DEPENDENT_QUERIES = {
    "bronze_column_profile",
    "gold_quality_refresh",
    "hospital_latest_upsert",
    "rating_trend_restatements",
    "silver_surveys_merge",
}


@pytest.fixture(scope="module")
def same_records_dir(odd_dir, tmp_path_factory) -> str:
    records = build_bronze_records(ReferenceLandingZone(odd_dir).loaded)
    return write_tables(tmp_path_factory.mktemp("records"), records)


def test_deduplication_uses_hash_aggregate(spark, data_dir):
    plan = get_query_plan(Inputs(spark, data_dir, *QUALITY_DATASETS).quality)
    assert "min_by" in plan and "Sort" not in plan
