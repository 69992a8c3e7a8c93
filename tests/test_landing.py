"""Tests for complete, safe reads of a landing zone stored as a directory tree or a deliveries table."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, get_query_plan
from tests.made_up import file_path
from wardlens.datasets import INFECTIONS, SPENDING
from wardlens.operators import sieve
from wardlens.operators.skew import BROADCAST_LIMIT_KEY
from wardlens.sources import landing
from wardlens.sources.bronze import BronzeLayer

FIRST = file_path(SPENDING)
FILES = {
    FIRST: "Score\né",
    file_path(SPENDING, sender="far south 100%"): "Score\n2",
    file_path(SPENDING, sender="_east"): "Score\n3",
    file_path(SPENDING, sender=".west/deep/er"): "Score\n4",
    file_path(INFECTIONS): "",
    "north/hospitals_04_2024/notes.txt": "no snapshot file",
}


@pytest.fixture
def bronze(spark, tmp_path) -> BronzeLayer:
    return BronzeLayer(spark, str(tmp_path / "bronze"))


@pytest.fixture
def zone(tmp_path) -> Path:
    landing_dir = tmp_path / "landing zone"
    for path, text in FILES.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_text(text, "latin-1")
    return landing_dir


def test_files_are_opened_only_after_selecting_latest_deliveries(spark, zone):
    files_df = landing.get_latest_deliveries(landing.read_deliveries(spark, str(zone)))
    plan = get_query_plan(landing.parse_file_metadata(files_df))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index("Join")


@pytest.mark.parametrize(
    "filter_words", [2, 2**21], ids=["crowded filters", "roomy filters"]
)
def test_only_ambiguous_rows_are_shuffled_when_broadcast_is_disabled(
    spark, configure, as_on_a_cluster, monkeypatch, filter_words
):
    configure({BROADCAST_LIMIT_KEY: "0"})
    monkeypatch.setattr(sieve, "_FILTER_WORDS", filter_words)
    df = spark.range(500).selectExpr("id", "repeat('x', int(id)) AS content")
    filtered_df = sieve.filter_by_key_flags(
        df, df.selectExpr("id", "id % 3 = 0 AS wanted"), ["id"]
    )
    assert_same_rows(filtered_df, [(i, "x" * i) for i in range(0, 500, 3)])
    plan = get_query_plan(filtered_df).partition("== Initial Plan ==")[2]
    definite_branch, _, ambiguous_branch = plan.partition("SortMergeJoin")
    assert not re.search(r"Exchange hashpartitioning\(id", definite_branch)
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*\n.*NOT \(\(_rejected", ambiguous_branch
    )
