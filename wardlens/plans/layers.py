"""Build and write the bronze, silver and gold layers, each from the persisted upstream layer.

Tables within a layer are built concurrently. A failed table is reported, keeps its last good
version and does not block the others. Each run records step statuses in the layer's `_runs` folder.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from wardlens import datasets
from wardlens.datasets import Dataset
from wardlens.plans import gold, ingest, measures, silver
from wardlens.session import try_run_all
from wardlens.sources.bronze import BronzeLayer
from wardlens.sources.tables import (
    BY_SNAPSHOT,
    BY_SNAPSHOT_SORTED,
    UNPARTITIONED,
    Layer,
    Table,
)

log = logging.getLogger(__name__)

SILVER_SOURCES: Mapping[str, Dataset] = {
    datasets.HOSPITAL_LATEST: datasets.HOSPITALS,
    **{dataset.silver_table: dataset for dataset in datasets.DATASETS},
}
GOLD_INPUTS: Mapping[str, tuple[str, ...]] = {
    datasets.DIM_HOSPITAL: (datasets.HOSPITAL_LATEST,),
    datasets.FACT_RATINGS: (datasets.HOSPITAL_HISTORY,),
    datasets.FACT_QUALITY: tuple(
        dataset.silver_table for dataset in datasets.QUALITY_DATASETS
    ),
    datasets.FACT_SATISFACTION: (datasets.SURVEYS.silver_table,),
    datasets.SCORECARD: datasets.STAR_TABLES,
}
SILVER_FOR_GOLD = tuple(
    name for table in datasets.STAR_TABLES for name in GOLD_INPUTS[table]
)
OK = "ok"
_RUNS_FOLDER = "_runs"
_CURRENT_STATE_TABLES = (
    datasets.HOSPITAL_LATEST,
    datasets.DIM_HOSPITAL,
    datasets.SCORECARD,
)


@dataclass(frozen=True)
class LayerRun:
    """Build results for the tables requested in a run."""

    tables: tuple[str, ...]
    errors: Mapping[str, BaseException]
    stale: Mapping[str, Sequence[str]] = field(default_factory=dict)
    """Maps each stale table to its inputs whose latest status is failed or stale."""

    @property
    def succeeded(self) -> list[str]:
        return [name for name in self.tables if name not in self.errors]

    @property
    def statuses(self) -> dict[str, str]:
        """Status of each table: `ok`, or `failed: ...` or `stale: ...` with the cause."""
        stale = {
            name: f"stale: built on {', '.join(deps)}"
            for name, deps in self.stale.items()
        }
        failed = {name: f"failed: {error}" for name, error in self.errors.items()}
        return dict.fromkeys(self.tables, OK) | stale | failed


def get_step_statuses(layer: Layer) -> dict[str, str]:
    """Return the latest step status of each table in a layer, across all runs."""
    statuses = {}
    for run_no in _list_run_numbers(layer):
        statuses |= layer.fs.read_json(f"{layer.location}/{_RUNS_FOLDER}/{run_no}.json")
    return statuses


def silver_table(layer: Layer, name: str) -> Table:
    """Return a silver table, partitioned by snapshot unless it holds only current state."""
    return layer.table(
        name, UNPARTITIONED if name in _CURRENT_STATE_TABLES else BY_SNAPSHOT
    )


def gold_table(layer: Layer, name: str) -> Table:
    """Return a gold table. Facts are partitioned by snapshot, with files sorted by hospital."""
    return layer.table(
        name, UNPARTITIONED if name in _CURRENT_STATE_TABLES else BY_SNAPSHOT_SORTED
    )


def with_silver_timestamp(df: DataFrame) -> DataFrame:
    """Add the `transformed_at` audit timestamp."""
    return df.withColumn("transformed_at", current_timestamp())


def with_gold_timestamp(df: DataFrame) -> DataFrame:
    """Add the `created_at` audit timestamp."""
    return df.withColumn("created_at", current_timestamp())


def build_silver_rows(name: str, bronze_df: DataFrame) -> DataFrame:
    """Transform bronze rows into the named silver table."""
    if name == datasets.HOSPITAL_HISTORY:
        return silver.clean_hospital_history(bronze_df)
    if name == datasets.HOSPITAL_LATEST:
        return silver.get_latest_hospitals(bronze_df)
    cleaned_df = silver.clean_measures(bronze_df, SILVER_SOURCES[name])
    # Cleaning unions two branches; coalesce single-partition input to avoid two files per snapshot.
    return (
        cleaned_df.coalesce(1) if bronze_df.rdd.getNumPartitions() == 1 else cleaned_df
    )


def build_gold_rows(name: str, read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Build the rows of a gold table from its inputs in `GOLD_INPUTS`."""
    inputs = {table: read_table(table) for table in GOLD_INPUTS[name]}
    if name == datasets.DIM_HOSPITAL:
        return gold.build_hospital_dimension(*inputs.values())
    if name == datasets.FACT_RATINGS:
        return gold.build_rating_fact(*inputs.values())
    if name == datasets.SCORECARD:
        return gold.scorecard(*inputs.values())
    build_fact = (
        gold.quality_fact if name == datasets.FACT_QUALITY else gold.satisfaction_fact
    )
    return build_fact(
        measures.stack({SILVER_SOURCES[table]: df for table, df in inputs.items()})
    )


def build_bronze(files_df: DataFrame, bronze_layer: BronzeLayer) -> LayerRun:
    """Ingest delivered snapshot files into the seven bronze tables."""
    tables = tuple(dataset.bronze_table for dataset in datasets.DATASETS)
    return _LayerBuilder(bronze_layer).conclude(
        LayerRun(tables, ingest.load(files_df, bronze_layer))
    )


def build_silver(
    spark: SparkSession,
    bronze_location: str,
    silver_location: str,
    tables: Iterable[str] = tuple(SILVER_SOURCES),
    resume: bool = False,
) -> LayerRun:
    """Build the silver tables from persisted bronze, fully overwriting each one.

    With `resume`, skip tables already built from the current bronze version. If later loads have
    changed bronze, reprocess only the affected snapshots.
    """
    bronze_layer = BronzeLayer(spark, bronze_location)
    silver_layer = Layer(spark, silver_location)
    builder = _LayerBuilder(silver_layer, resume)
    snapshot_versions = bronze_layer.snapshot_versions()

    def build_table(name: str) -> None:
        dataset = SILVER_SOURCES[name]
        builder.build(
            silver_table(silver_layer, name),
            {dataset.bronze_table: bronze_layer.version_of(dataset)},
            snapshot_versions.get(dataset.bronze_table),
            lambda predicate: with_silver_timestamp(
                build_silver_rows(name, bronze_layer.rows(dataset).filter(predicate))
            ),
        )

    tables = tuple(tables)
    errors = try_run_all(spark, {name: partial(build_table, name) for name in tables})
    return builder.conclude(LayerRun(tables, errors))


def build_gold(
    spark: SparkSession,
    silver_location: str,
    gold_location: str,
    tables: Iterable[str] = datasets.GOLD_TABLES,
    resume: bool = False,
) -> LayerRun:
    """Build the dimension and fact tables from persisted silver, then the scorecard from those.

    With `resume`, skip tables already built from the current input versions and rebuild only the
    changed snapshots of fact tables. A table is stale if an input's last step failed.
    """
    silver_layer = Layer(spark, silver_location)
    gold_layer = Layer(spark, gold_location)
    builder = _LayerBuilder(gold_layer, resume)

    def build_table(name: str, source: Layer) -> None:
        inputs = [source.table(table) for table in GOLD_INPUTS[name]]
        builder.build(
            gold_table(gold_layer, name),
            {table.name: table.version() for table in inputs},
            _combine_input_versions(
                [table.record().get("snapshots") for table in inputs]
            ),
            lambda predicate: with_gold_timestamp(
                build_gold_rows(name, source.read)
            ).filter(predicate),
        )

    run = LayerRun((), {})
    previous_statuses = get_step_statuses(silver_layer) | get_step_statuses(gold_layer)
    tables = tuple(tables)
    for names, source in (
        (datasets.STAR_TABLES, silver_layer),
        ((datasets.SCORECARD,), gold_layer),
    ):
        names = [name for name in names if name in tables]
        failed_or_stale = {
            name
            for name, status in (previous_statuses | run.statuses).items()
            if status != OK
        }
        stale = {
            name: deps
            for name in names
            if (deps := sorted(failed_or_stale & {*GOLD_INPUTS[name]}))
        }
        errors = try_run_all(
            spark, {name: partial(build_table, name, source) for name in names}
        )
        run = LayerRun(
            (*run.tables, *names), {**run.errors, **errors}, {**run.stale, **stale}
        )
    return builder.conclude(run)


class _LayerBuilder:
    """Writes the tables of one run, recording the run number and input versions with each."""

    def __init__(self, layer: Layer, resume: bool = False):
        self._layer = layer
        self._run_no = 1 + max(_list_run_numbers(layer), default=0)
        self._resume = resume

    def build(
        self,
        table: Table,
        input_versions: dict[str, str],
        snapshot_versions: dict[str, str] | None,
        build_rows: Callable[[Column], DataFrame],
    ) -> None:
        """Write a table. `snapshot_versions` maps each snapshot to its input version, if known.

        `build_rows` returns the table's rows for the snapshots that match a predicate.
        """
        previous_metadata = (self._resume and table.record()) or {}
        metadata = {
            "run_no": self._run_no,
            "inputs": input_versions,
            "snapshots": snapshot_versions,
        }
        previous_versions = previous_metadata.get("snapshots")
        if previous_metadata.get("inputs") == input_versions:
            log.info("%s is finished and up to date", table.name)
        elif table.layout.partition_by and None not in (
            previous_versions,
            snapshot_versions,
        ):
            changed_partitions = sorted(
                {
                    (date,)
                    for date, _ in previous_versions.items() ^ snapshot_versions.items()
                }
            )
            table.update(
                build_rows(table.layout.within(changed_partitions)),
                changed_partitions,
                **metadata,
            )
            log.info(
                "%s: %d snapshots rewritten in run %d",
                table.name,
                len(changed_partitions),
                self._run_no,
            )
        else:
            table.overwrite(build_rows(lit(True)), **metadata)
            log.info("%s written in run %d", table.name, self._run_no)

    def conclude(self, run: LayerRun) -> LayerRun:
        for name, deps in run.stale.items():
            log.error("%s is stale: the last step failed for %s", name, ", ".join(deps))
        path = f"{self._layer.location}/{_RUNS_FOLDER}/{self._run_no}.json"
        self._layer.fs.create_json(path, run.statuses)
        return run


def _list_run_numbers(layer: Layer) -> list[int]:
    folder = f"{layer.location}/{_RUNS_FOLDER}"
    files = layer.fs.children(folder) if layer.fs.exists(folder) else []
    return sorted(
        int(name.removesuffix(".json")) for name in files if name.endswith(".json")
    )


def _combine_input_versions(
    inputs: list[dict[str, str] | None],
) -> dict[str, str] | None:
    if None in inputs:
        return None
    dates = set().union(*inputs)
    return {
        date: "; ".join(versions.get(date, "") for versions in inputs) for date in dates
    }
