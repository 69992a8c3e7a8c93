"""Slow, pure-Python reference for landing zone ingestion, used to verify the Spark jobs."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import pairwise
from math import isfinite

import pyarrow.parquet as pq

from wardlens.datasets import DATASETS, Dataset
from wardlens.functions.delimited import NULL_TOKENS
from wardlens.sources.landing import EXPECTED_FILES


def parse_csv(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV character by character. Return the records and whether a quote is unterminated."""
    records, fields, field = [], [], None
    in_quotes, position = False, 0
    while position < len(text):
        character = text[position]
        pair = text[position : position + 2]
        position += 1
        if in_quotes and pair == '""':
            field, position = field + '"', position + 1
        elif in_quotes:
            in_quotes = character != '"'
            field += character if in_quotes else ""
        elif character == '"' and field is None:
            in_quotes, field = True, ""
        elif character == ",":
            fields, field = [*fields, field or ""], None
        elif character == "\n":
            if fields or field is not None:
                records.append([*fields, field or ""])
            fields, field = [], None
        elif pair != "\r\n":
            field = (field or "") + character
    if fields or field is not None:
        records.append([*fields, field or ""])
    return records, in_quotes


def parse_number(text: str | None) -> float | None:
    if text is None or set(text.strip(" \t\n\r\v\f")) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if isfinite(float(text)) else None
    except ValueError:
        return None


def is_snapshot_folder(name: str) -> bool:
    return name.startswith("hospitals_") and name.count("_") == 2


def parse_snapshot_date(folder: str) -> str:
    return "{2}-{1}-01".format(*folder.split("_"))


@dataclass(order=True)
class Delivery:
    delivered_at: datetime
    file_id: int
    source_no: int
    file_path: str
    file_bytes: bytes

    def __post_init__(self):
        *_, self.folder, self.name = ["", *self.file_path.split("/")]
        self.table = self.name[:-4].lower().replace("-", "_")
        self.records, self.open_quote = parse_csv(self.file_bytes.decode("latin-1"))
        self.header = self.records[0] if len(self.records) > self.open_quote else None
        self.loads = bool(self.header) and not self.open_quote
        self.loads = self.loads and max(map(len, self.records)) == len(self.header)
        self.row_count = len(self.records) - 1 if self.loads else None

    @property
    def date(self) -> str:
        return parse_snapshot_date(self.folder)

    @cached_property
    def names(self) -> list[str]:
        name_counts, names = Counter(), []
        for field in self.header:
            name = re.sub("[ /]", "_", field.strip().lower())
            names.append(f"{name}.{name_counts[name]}" if name_counts[name] else name)
            name_counts[name] += 1
        return names

    def numbered_values(self) -> list[tuple[int, list[tuple[str, str]]]]:
        return [
            (
                row_number,
                [
                    cell
                    for cell in zip(self.names, record)
                    if cell[1] not in NULL_TOKENS
                ],
            )
            for row_number, record in enumerate(self.records[1:], start=1)
        ]

    def numbered_fields(self) -> list[tuple[int, list[str]]]:
        return [
            (row_number, sorted(map("=".join, cells)))
            for row_number, cells in self.numbered_values()
        ]

    def keyed_records(self) -> dict[tuple, tuple[int, list[str]]]:
        """Return records keyed by hospital ID, measure ID and occurrence number."""
        (dataset,) = (dataset for dataset in DATASETS if dataset.file_name == self.name)
        key_counts, records_by_key = Counter(), {}
        for (_, cells), record in zip(self.numbered_values(), self.numbered_fields()):
            hospital, measure = map(
                dict(cells).get, ("facility_id", dataset.measure_column)
            )
            key = hospital and hospital.strip().rjust(6, "0"), measure
            key_counts[key] += 1
            records_by_key[*key, key_counts[key]] = record
        return records_by_key


def build_bronze_records(files: list[Delivery]) -> dict[Dataset, list[dict]]:
    """Build bronze rows from valid files, in the order used to break ties between duplicates."""
    return {
        dataset: [
            {
                **{k: v for k, v in cells if k in dataset.source_columns},
                "snapshot_date": file.date,
            }
            for file in sorted(files, key=lambda file: file.file_path)
            if file.name == dataset.file_name
            for _, cells in file.numbered_values()
        ]
        for dataset in DATASETS
    }


class ReferenceLandingZone:
    """Reference implementation with one method per ingestion query, yielding its expected rows."""

    def __init__(self, data_dir: str, tables: tuple[str, ...] = ("raw_files",)):
        self.deliveries = sorted(
            Delivery(**row, source_no=source_no)
            for source_no, name in enumerate(tables)
            for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )
        self.by_path = defaultdict(list)
        for file in self.deliveries:
            if is_snapshot_folder(file.folder) and file.name in EXPECTED_FILES:
                self.by_path[file.file_path].append(file)
        self.current = {path: files[-1] for path, files in self.by_path.items()}
        self.loaded = [file for file in self.current.values() if file.loads]

    def _expected(self) -> list[tuple[str, str, str, Delivery | None]]:
        directories = [file.file_path.split("/")[:-1] for file in self.deliveries]
        folders = {
            ("/".join(segments[: depth + 1]), name)
            for segments in directories
            for depth, name in enumerate(segments)
            if is_snapshot_folder(name)
        }
        return [
            (path, folder, name, self.current.get(f"{path}/{name}"))
            for path, folder in folders
            for name in EXPECTED_FILES
        ]

    def raw_file_discovery(self):
        for path, file in self.current.items():
            path_fields = (file.folder, file.date, file.name, file.table)
            yield path, file.file_id, *path_fields, len(file.file_bytes), len(
                self.by_path[path]
            )

    def bronze_ingest(self):
        for file in self.loaded:
            for row_number, fields in file.numbered_fields():
                yield file.file_path, row_number, file.table, file.date, file.folder, file.name, fields

    def stream_bronze_ingest(self):
        for path, files in self.by_path.items():
            for file in [file for file in files if file.loads][-1:]:
                for row_number, fields in file.numbered_fields():
                    yield path, row_number, file.file_id, file.table, file.date, fields

    def bronze_ingest_manifest(self):
        """Yield manifest rows. The last column only flags whether an error message is present."""
        for path, folder, name, file in self._expected():
            status = (
                "skipped" if file is None else "success" if file.loads else "failed"
            )
            yield path, name, parse_snapshot_date(
                folder
            ), status, file and file.row_count, status == "failed"

    def sender_delivery_report(self):
        expected = defaultdict(list)
        for path, _, _, file in self._expected():
            expected[path.split("/")[0]].append(file)
        for sender, files in expected.items():
            received = [file for file in files if file]
            loaded = [file for file in received if file.loads]
            counts = (
                len(files),
                len(loaded),
                len(files) - len(received),
                len(received) - len(loaded),
            )
            latest_date = max((file.date for file in loaded), default=None)
            yield sender, *counts, sum(file.row_count for file in loaded), latest_date

    def raw_snapshot_profile(self):
        for path, folder, name, file in self._expected():
            if folder == "hospitals_01_2024":
                header, row_count = (
                    (file.header, file.row_count) if file else (None, None)
                )
                yield path, name, bool(file), row_count, header and len(header), header

    def bronze_snapshot_reload(self):
        for path, (first, *redeliveries) in self.by_path.items():
            if redeliveries and redeliveries[-1].loads:
                state = "reloaded", redeliveries[-1].file_id, redeliveries[-1].row_count
            elif first.loads:
                state = (
                    "kept_old" if redeliveries else "loaded",
                    first.file_id,
                    first.row_count,
                )
            else:
                state = "failed", None, 0
            yield path, first.table, first.date, *state

    def bronze_union_by_name(self):
        columns = (
            "facility_id facility_name address city_town state zip_code county_parish "
            "telephone_number hospital_overall_rating period_months"
        ).split()
        for file in self.loaded:
            if file.name == EXPECTED_FILES[0]:
                for row_number, cells in file.numbered_values():
                    yield file.file_path, row_number, file.date, *map(
                        dict(cells).get, columns
                    )

    def raw_type_inference(self):
        for file in self.loaded:
            for index, name in enumerate(file.names):
                cells = [
                    record[index] for record in file.records[1:] if index < len(record)
                ]
                values = [cell for cell in cells if cell not in NULL_TOKENS]
                numbers = [value for value in values if parse_number(value) is not None]
                integers = [
                    int(number) for number in numbers if not set(number) & set(".eE")
                ]
                longs = [number for number in integers if -(2**63) <= number < 2**63]
                type_by_count = {len(numbers): "double", len(longs): "long", 0: "empty"}
                inferred_type = type_by_count.get(len(values), "string")
                yield file.file_path, index + 1, name, inferred_type, len(values), len(
                    numbers
                )

    def raw_schema_drift(self):
        history = defaultdict(list)
        for file in sorted(self.loaded, key=lambda file: (file.date, file.file_path)):
            history[file.file_path.split("/")[0], file.table].append(file)
        for (sender, table), files in history.items():
            for old, new in pairwise(files):
                if old.names != new.names:
                    common = set(old.names) & set(new.names)
                    added, removed = (
                        sorted(set(file.names) - common) for file in (new, old)
                    )
                    orderings = {
                        tuple(sorted(common, key=file.names.index))
                        for file in (new, old)
                    }
                    drift = added, removed, len(orderings) > 1
                    yield new.file_path, sender, table, new.date, old.file_path, *drift

    def raw_bad_records(self):
        for path, file in self.current.items():
            if not file.records:
                yield path, 0, "no_header", None, None, True
            for row_number, record in enumerate(file.records):
                if file.open_quote and row_number == len(file.records) - 1:
                    yield path, row_number, "open_quote", None, None, True
                elif (actual := len(record)) != (expected := len(file.header)):
                    error_type = (
                        "too_many_fields" if actual > expected else "too_few_fields"
                    )
                    yield path, row_number, error_type, actual, expected, not file.loads

    def redelivery_record_changes(self):
        for path, files in self.by_path.items():
            valid = [
                (version, file)
                for version, file in enumerate(files, start=1)
                if file.loads
            ]
            for (_, previous), (version, file) in pairwise([(0, None), *valid]):
                old, new = (
                    previous.keyed_records() if previous else {}
                ), file.keyed_records()
                metadata = path, version, file.file_id, previous and previous.file_id
                for key in old | new if version > 1 else ():
                    row_numbers, fields = zip(
                        *(rows.get(key, (None, None)) for rows in (old, new))
                    )
                    change = (
                        "added"
                        if key not in old
                        else "altered" if key in new else "removed"
                    )
                    if fields[0] != fields[1]:
                        yield *metadata, file.table, file.date, *key, change, *row_numbers, *fields
