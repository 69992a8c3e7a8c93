"""Stored tables: plain, Hive-partitioned Parquet folders that any engine can read.

A table is committed once it has a `_table.json` metadata file, which is written after the data.
The file stores the schema, so reads skip schema inference from footers, partition values stay
strings and empty tables are readable. Only one job at a time may work on a table.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from wardlens.functions.quoting import identifier
from wardlens.sources.filesystem import FileSystem

METADATA_FILE = "_table.json"
# The values of selected table partitions, or None for all partitions.
Partitions = Collection[Sequence] | None
ALL_PARTITIONS = None
_SWAP_LOCK = Lock()
# Table paths created by the current run, keyed by the table version it wrote.
_OWN_PATHS: dict[str, set[str]] = {}
# A rename, as (source path, target path).
_Move = tuple[str, str]
# The paths that a commit archives, and the renames that install their replacements.
_Changes = tuple[list[str], list[_Move]]


class MissingTableError(FileNotFoundError):
    """Raised when a table was never written or its write did not complete."""


@dataclass(frozen=True)
class TableLayout:
    """A table's partition columns and sort order within files."""

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame to a path that does not exist yet."""
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.parquet(path, partitionBy=list(self.partition_by) or None)

    def partitions_of(self, df: DataFrame) -> list[tuple]:
        """Collect the distinct partition values in a DataFrame."""
        return list(map(tuple, df.select(*self.partition_by).distinct().collect()))

    def within(self, partitions: Iterable[Sequence]) -> Column:
        """Build a filter on the given partition values that allows partition pruning."""
        partition_keys = ["/".join(map(str, values)) for values in partitions]
        return concat_ws("/", *self.partition_by).isin(partition_keys)


UNPARTITIONED = TableLayout()
BY_SNAPSHOT = TableLayout(partition_by=("snapshot_date",))
BY_SNAPSHOT_SORTED = TableLayout(
    partition_by=("snapshot_date",), sort_by=("hospital_id",)
)


class Layer:
    """A folder of tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.fs = FileSystem(spark, location)
        self.location = self.fs.qualified(location)

    def table(self, name: str, layout: TableLayout = UNPARTITIONED) -> "Table":
        return Table(self, name, layout, swap_name=name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()


@dataclass(frozen=True)
class Table:
    """A table in a layer. Tables that are always updated together share a `swap_name`."""

    layer: Layer
    name: str
    layout: TableLayout
    swap_name: str

    @property
    def path(self) -> str:
        return f"{self.layer.location}/{self.name}"

    @property
    def record_path(self) -> str:
        return f"{self.path}/{METADATA_FILE}"

    def record(self) -> dict | None:
        """Complete any interrupted commit and return the table metadata, or None if uncommitted."""
        AtomicTableWriter(self.layer, self.swap_name).finish()
        fs = self.layer.fs
        return fs.read_json(self.record_path) if fs.exists(self.record_path) else None

    def exists(self) -> bool:
        return self.record() is not None

    def version(self) -> str:
        """Return the version ID, which changes on every write."""
        return self.finished_record()["version"]

    def schema(self) -> StructType:
        return StructType.fromJson(self.finished_record()["schema"])

    def read(self) -> DataFrame:
        """Read a committed table, preserving the column order it was written with."""
        schema = self.schema()
        df = self.layer.spark.read.schema(schema).parquet(self.path)
        return df.selectExpr(*map(identifier, schema.names))

    def finished_record(self) -> dict:
        """Like `record`, but raise `MissingTableError` if the table is not committed."""
        metadata = self.record()
        if metadata is None:
            raise MissingTableError(f"no finished table at {self.path}")
        return metadata

    def overwrite(self, df: DataFrame, **properties: object) -> "Table":
        """Atomically overwrite the whole table and store `properties` in its metadata."""
        self.update(df, ALL_PARTITIONS, **properties)
        return self

    def update(
        self, df: DataFrame, replacing: Partitions = (), **properties: object
    ) -> None:
        """Stage and commit `df`, which may derive from this table; see `AtomicTableWriter.stage`."""
        writer = AtomicTableWriter(self.layer, self.swap_name)
        writer.stage(self, df, replacing, **properties)
        writer.commit()


@dataclass(frozen=True)
class _StagedWrite:
    """Data staged for a table, with the additional partitions it replaces and table properties."""

    folder: str
    schema: StructType
    replacing: Partitions
    notes: dict


class AtomicTableWriter:
    """Update tables atomically, so an interruption leaves either all old or all new rows.

    Spark's overwrite deletes before it commits, which loses data when a table is updated from its
    own rows. This writer stages the new rows first, saves the required renames in a small plan
    file and then executes them. If the commit is interrupted, the next job to open the table
    completes it. Data from earlier runs is archived under `_superseded` to allow rollback. Data
    written and then replaced within this run is deleted, so micro-batch output does not accumulate.
    """

    def __init__(self, layer: Layer, name: str):
        self._fs = layer.fs
        self._root = layer.location
        self._name = name
        self._plan_file = f"{layer.location}/_staging/{name}.json"
        self._staged: dict[Table, list[_StagedWrite]] = {}

    def new_folder(self) -> str:
        """Return a unique staging path that is hidden from readers of the layer."""
        return f"{self._root}/_staging/{self._name}-{uuid4().hex}"

    def stage(
        self,
        table: Table,
        df: DataFrame,
        replacing: Partitions = (),
        **properties: object,
    ) -> str:
        """Stage an overwrite of the partitions in `df`, or of the whole table if unpartitioned.

        Partitions listed in `replacing` are dropped even if `df` has no rows for them.
        Return the staging folder, which holds the data until the commit.
        """
        folder = self.new_folder()
        table.layout.write(df, folder)
        self._staged.setdefault(table, []).append(
            _StagedWrite(folder, df.schema, replacing, properties)
        )
        return folder

    def withdraw(self, table: Table) -> None:
        """Discard a table's staged writes, excluding it from the commit."""
        for write in self._staged.pop(table, ()):
            self._fs.remove_own(write.folder)

    def commit(self) -> None:
        """Commit all staged writes."""
        all_to_archive = []
        all_to_install = []
        to_delete = set()
        for table, staged_writes in self._staged.items():
            metadata, version = table.record(), uuid4().hex
            is_partial = (
                metadata
                and table.layout.partition_by
                and staged_writes[0].replacing is not ALL_PARTITIONS
            )
            plan_changes = (
                self._partition_changes if is_partial else self._whole_table_changes
            )
            to_archive, to_install = plan_changes(table, staged_writes, version)
            current_run_paths = (
                _OWN_PATHS.pop(metadata["version"], set()) if metadata else set()
            )
            to_delete.update(
                path for path in to_archive if {path, table.path} & current_run_paths
            )
            _OWN_PATHS[version] = current_run_paths | {
                live_path for _, live_path in to_install
            }
            all_to_archive += to_archive
            all_to_install += to_install
        self.put_in_place(all_to_archive, all_to_install, to_delete)
        for table in list(self._staged):
            self.withdraw(table)

    def put_in_place(
        self,
        to_archive: list[str],
        to_install: list[_Move],
        to_delete: Collection[str] = (),
    ) -> None:
        """Atomically archive old paths and install their replacements.

        `to_delete` is the subset of `to_archive` created by this run, which is deleted afterwards.
        """
        archive = f"{self._root}/_superseded/{self._name}-{uuid4().hex}"
        archive_paths = {
            path: archive + path.removeprefix(self._root) for path in to_archive
        }
        plan = {
            "archive": archive,
            "retire": list(archive_paths.items()),
            "install": to_install,
        }
        with _SWAP_LOCK:
            if not to_archive and len(to_install) <= 1:
                self._carry_out(plan)
                return
            self._fs.create_json(self._plan_file, plan)
            self._carry_out(plan)
            self._fs.remove_own(self._plan_file)
        for path in (
            [archive]
            if len(to_delete) == len(to_archive)
            else map(archive_paths.get, to_delete)
        ):
            self._fs.remove_own(path)

    def finish(self) -> None:
        """Complete any pending renames from an interrupted commit."""
        with _SWAP_LOCK:
            if self._fs.exists(self._plan_file):
                plan = self._fs.read_json(self._plan_file)
                self._carry_out(plan)
                self._fs.move(self._plan_file, f"{plan['archive']}/_swap.json")

    def _carry_out(self, plan: dict) -> None:
        for live_path, archive_path in plan["retire"]:
            if not self._fs.exists(archive_path):
                self._fs.move(live_path, archive_path)
        for staged_path, live_path in plan["install"]:
            if self._fs.exists(staged_path):
                self._fs.move(staged_path, live_path)

    def _whole_table_changes(
        self, table: Table, staged_writes: list[_StagedWrite], version: str
    ) -> _Changes:
        """Plan a full overwrite: install the first staged folder, then the others' partitions."""
        first_write, *other_writes = staged_writes
        self._stage_record(
            first_write, [write.schema for write in staged_writes], version
        )
        to_archive = [table.path] if self._fs.exists(table.path) else []
        return to_archive, [
            (first_write.folder, table.path),
            *self._arrivals(table, other_writes).values(),
        ]

    def _partition_changes(
        self, table: Table, staged_writes: list[_StagedWrite], version: str
    ) -> _Changes:
        """Plan a partial overwrite that replaces the affected partitions and the metadata file."""
        schemas = [table.schema(), *(write.schema for write in staged_writes)]
        metadata_path = self._stage_record(staged_writes[0], schemas, version)
        moves = self._arrivals(table, staged_writes)
        replaced = {
            *moves,
            *(
                tuple(map(str, key))
                for write in staged_writes
                for key in write.replacing
            ),
        }
        existing = self._partitions(table.path, table.layout)
        to_archive = [
            f"{table.path}/{existing[values]}"
            for values in replaced.intersection(existing)
        ]
        return [*to_archive, table.record_path], [
            *moves.values(),
            (metadata_path, table.record_path),
        ]

    def _stage_record(
        self, write: _StagedWrite, schemas: list[StructType], version: str
    ) -> str:
        """Stage a metadata file with the merged schema and return its path."""
        fields = {field.name: field for schema in schemas for field in schema}
        schema = StructType(list(fields.values())).jsonValue()
        path = f"{write.folder}/{METADATA_FILE}"
        self._fs.create_json(
            path, {"version": version, **write.notes, "schema": schema}
        )
        return path

    def _arrivals(
        self, table: Table, staged_writes: list[_StagedWrite]
    ) -> dict[tuple[str, ...], _Move]:
        """Map each staged partition's values to the rename that moves it into the table."""
        return {
            values: (f"{write.folder}/{relative_path}", f"{table.path}/{relative_path}")
            for write in staged_writes
            for values, relative_path in self._partitions(
                write.folder, table.layout
            ).items()
        }

    def _partitions(
        self, folder: str, layout: TableLayout
    ) -> dict[tuple[str, ...], str]:
        """Return the relative path of each partition under a folder, keyed by partition values."""
        paths: list[list[str]] = [[]]
        for column in layout.partition_by:
            paths = [
                [*segments, name]
                for segments in paths
                for name in self._fs.children("/".join([folder, *segments]))
                if name.startswith(f"{column}=")
            ]
        return {
            tuple(unquote(segment.partition("=")[2]) for segment in segments): "/".join(
                segments
            )
            for segments in paths
        }
