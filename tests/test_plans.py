"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tests.comparison import get_query_plan
from wardlens.datasets import HOSPITALS, QUALITY_DATASETS, SURVEYS
from wardlens.operators.skew import BROADCAST_LIMIT_KEY
from wardlens.plans import silver
from wardlens.queries import data_quality, reporting, timelines
from wardlens.queries.workspace import Inputs
from wardlens.sources import landing

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in top-down order, from the output to the scans."""
    return re.findall(r"[+:]- (\w+)", plan)


def test_cleaning_deduplicates_map_side_before_single_shuffle(spark, sample_dir):
    bronze_df = Inputs(spark, sample_dir, SURVEYS).bronze[SURVEYS]
    operators = get_plan_operators(
        get_query_plan(silver.clean_measures(bronze_df, SURVEYS))
    )
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"


def test_facts_aggregate_before_each_shuffle_without_joins_or_sorts(spark, sample_dir):
    inputs = Inputs(spark, sample_dir, SURVEYS, *QUALITY_DATASETS)
    for fact_df in (inputs.quality, inputs.satisfaction):
        operators = get_plan_operators(get_query_plan(fact_df))
        shuffle_inputs = [
            child for op, child in zip(operators, operators[1:]) if op == "Exchange"
        ]
        assert shuffle_inputs == ["HashAggregate"] * 2
        assert not any("Join" in op or "Sort" in op for op in operators)


def test_report_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_query_plan(
        reporting.report_rating_trends(spark, sample_dir), "formatted"
    )
    scanned_columns = set(
        re.findall(r"(\w+):\w+[,>]", re.search("ReadSchema: .*", plan)[0])
    )
    assert scanned_columns == {
        "facility_id",
        "hospital_type",
        "hospital_overall_rating",
        "snapshot_date",
    }
    assert "hospital_type" in re.search("PushedFilters: .*", plan)[0]


def test_grouped_report_joins_ratings_once(spark, sample_dir):
    operators = get_plan_operators(
        get_query_plan(reporting.report_top_states(spark, sample_dir))
    )
    assert [op for op in operators if "Join" in op] == ["SortMergeJoin"]


def test_names_are_title_cased_after_selecting_latest_rows(spark, sample_dir):
    plan = get_query_plan(Inputs(spark, sample_dir, HOSPITALS).dimension)
    assert "initcap" not in plan[plan.index("Exchange") :]


def test_file_is_split_once_and_chunked_in_single_codegen_stage(
    spark, configure, sample_dir
):
    configure({"spark.sql.adaptive.enabled": "false"})
    files_df = landing.get_latest_deliveries(landing.read_deliveries(spark, sample_dir))
    plan = get_query_plan(landing.parse_file_chunks(files_df).filter("problem IS NULL"))
    whole_file_operators = [
        line for line in plan.splitlines() if re.search(r"text#|slice\(rec", line)
    ]
    assert plan.count("regexp_extract_all(text#") == 1
    assert (
        len({re.search(r"- (\*\(\d+\))", line)[1] for line in whole_file_operators})
        == 1
    )
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        reporting.report_worst_readmissions,
        reporting.scorecard_cube,
        timelines.hospital_snapshot_changes,
        timelines.hospital_name_matches,
        timelines.persistent_worse_measures,
        data_quality.hospital_reporting_gaps,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_forced_broadcast(
    spark, sample_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Broadcast",
        get_query_plan(query(spark, sample_dir)),
    )
