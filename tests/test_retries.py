"""Tests that jobs neither lose nor duplicate rows when tasks fail midway and are retried."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.comparison import assert_matches_reference_sql
from wardlens.datasets import DATASETS
from wardlens.plans import identity
from wardlens.queries.workspace import Inputs
from wardlens.sources.landing import read_deliveries


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits them."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_fuzzy_name_matching_is_correct_after_task_retries(spark, odd_dir):
    matches_df = identity.find_fuzzy_name_matches(
        fail_first_attempt(Inputs(spark, odd_dir, *DATASETS).dimension)
    )
    assert_matches_reference_sql(matches_df, odd_dir, "hospital_name_matches")
