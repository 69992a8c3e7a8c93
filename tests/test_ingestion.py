"""Tests for ingesting delivered CSV files into bronze and through to the scorecard."""

import logging

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import file_path
from tests.plain_loader import ReferenceLandingZone
from wardlens.datasets import DATASETS, HOSPITALS, INFECTIONS, SPENDING
from wardlens.plans import silver
from wardlens.queries import streams
from wardlens.sources.bronze import BronzeLayer

FIRST = file_path(SPENDING, "hospitals_01_2024")
SECOND = file_path(SPENDING, "hospitals_04_2024")
OTHER_SENDER_PATH = file_path(SPENDING, "hospitals_01_2024", "south")
# Simulated corruption: the file is truncated inside a quoted field.
TRUNCATED_CSV = 'Score\n"9'


@pytest.fixture
def bronze(spark, tmp_path) -> BronzeLayer:
    return BronzeLayer(spark, str(tmp_path / "bronze"))


def read_bronze_scores(bronze: BronzeLayer):
    return bronze.rows(SPENDING).select("file_path", "score")


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_bronze_ingest,
    ],
)
def test_query_matches_reference_loader(query, data_dir, result):
    assert_same_rows(result, getattr(ReferenceLandingZone(data_dir), query.__name__)())
