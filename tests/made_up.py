"""Builders for small test inputs. All hospitals, names and numbers in the tests are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlens.datasets import DATASETS, Dataset

JANUARY, APRIL, JULY, OCTOBER = (f"2024-{month:02}-01" for month in (1, 4, 7, 10))
ACUTE = "Acute Care Hospitals"
NOON = datetime(2025, 9, 30, 12, tzinfo=UTC)

_TIME = pa.timestamp("us", "UTC")
_DELIVERY_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "delivered_at": _TIME,
        "file_bytes": pa.binary(),
    }
)


def make_hospital_row(
    hospital: str | None, date: str, rating: str | None = None, **overrides
) -> dict:
    """Build a row for the hospitals table."""
    defaults = {"hospital_type": ACUTE, "hospital_overall_rating": rating}
    return {"facility_id": hospital, "snapshot_date": date, **defaults, **overrides}


def make_score_row(
    hospital: str | None, date: str, measure: str | None, value: str, **overrides
) -> dict:
    """Build a row for a measure table that has a score column."""
    key_fields = {"facility_id": hospital, "snapshot_date": date}
    return {**key_fields, "measure_id": measure, "score": value, **overrides}


def make_survey_row(
    hospital: str | None, date: str, measure: str, value: str | None, **overrides
) -> dict:
    """Build a row for the patient survey table."""
    key_fields = {"facility_id": hospital, "snapshot_date": date}
    return {
        **key_fields,
        "hcahps_measure_id": measure,
        "patient_survey_star_rating": value,
        **overrides,
    }


def bronze_table(dataset: Dataset, rows: Iterable[Mapping]) -> pa.Table:
    """Build a bronze table. Omitted source columns are null, and row numbers start at 1."""
    string_columns = [
        *dataset.source_columns,
        "footnote",
        "snapshot_date",
        "snapshot_folder",
        "source_file",
    ]
    columns = {
        "source_row": pa.int64(),
        **dict.fromkeys(string_columns, pa.string()),
        "ingested_at": _TIME,
    }
    rows_with_metadata = [
        {
            "source_row": row_number,
            "snapshot_folder": "hospitals_{1}_{0}".format(
                *row["snapshot_date"].split("-")
            ),
            "source_file": dataset.file_name,
            "ingested_at": NOON,
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_metadata, pa.schema(columns))


def file_path(
    dataset: Dataset, folder: str = "hospitals_01_2024", sender: str = "north"
) -> str:
    return f"{sender}/hospitals_2024/{folder}/{dataset.file_name}"


def make_delivery_table(
    files: Iterable[tuple[str, str, int]], first_id: int = 1
) -> pa.Table:
    """Build a delivery table from (path, text, minutes after `NOON`) tuples."""
    rows = [
        {
            "file_id": file_id,
            "file_path": path,
            "delivered_at": NOON + timedelta(minutes=minutes),
            "file_bytes": text.encode("latin-1"),
        }
        for file_id, (path, text, minutes) in enumerate(files, start=first_id)
    ]
    return pa.Table.from_pylist(rows, _DELIVERY_SCHEMA)


def write_tables(
    folder: Path,
    bronze: Mapping[Dataset, Sequence[Mapping]] | None = None,
    files: Iterable[tuple[str, str, int]] = (),
    corrections: Iterable[tuple[str, str, int]] = (),
) -> str:
    """Write the seven bronze tables and the delivery tables. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for dataset in DATASETS:
        table = bronze_table(dataset, (bronze or {}).get(dataset, ()))
        pq.write_table(table, folder / f"{dataset.extract_name}.parquet")
    pq.write_table(make_delivery_table(files), folder / "raw_files.parquet")
    pq.write_table(make_delivery_table(corrections), folder / "raw_corrections.parquet")
    return str(folder)


def list_parquet_files(folder: str | Path) -> set[str]:
    """Return the relative paths of a folder's Parquet files. Spark never reuses a file name."""
    root = Path(str(folder).removeprefix("file:"))
    return {
        str(path.relative_to(root))
        for path in root.rglob("*.parquet")
        if path.is_file()
    }
