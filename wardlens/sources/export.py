"""Export reports as CSV files."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from wardlens.functions.delimited import split_records
from wardlens.functions.numbers import format_decimal
from wardlens.operators.columns import union_by_name
from wardlens.session import run_all
from wardlens.sources.tables import Layer, AtomicTableWriter

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quoteAll": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], location: str
) -> list[str]:
    """Write each report as `<location>/<name>/<name>.csv` and return those paths.

    All fields are quoted and nulls are written as empty fields. Once all reports are staged, they
    replace the previous export together. The previous export is kept under `_superseded`.
    """
    target = Layer(spark, location)
    writer = AtomicTableWriter(target, "export")
    staging_dir = writer.new_folder()

    def write_report(name: str) -> None:
        report_df = reports[name]
        report_dir = f"{staging_dir}/{name}"
        double_columns = [
            column for column, dtype in report_df.dtypes if dtype == "double"
        ]
        # coalesce(1) only affects the final stage, which holds the small, sorted report output.
        formatted_df = report_df.withColumns(
            {column: format_decimal(column) for column in double_columns}
        )
        formatted_df.coalesce(1).write.options(**_CSV_OPTIONS).csv(report_dir)
        (part_file,) = (
            file for file in target.fs.children(report_dir) if file.startswith("part-")
        )
        target.fs.move(f"{report_dir}/{part_file}", f"{report_dir}/{name}.csv")

    run_all(spark, {name: partial(write_report, name) for name in reports})
    moves = [(f"{staging_dir}/{name}", f"{target.location}/{name}") for name in reports]
    writer.put_in_place([dest for _, dest in moves if target.fs.exists(dest)], moves)
    target.fs.remove_own(staging_dir)
    return [f"{location}/{name}/{name}.csv" for name in reports]


def read_exported_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read raw exported records as `report_no` (1-based), `record_no` (0-based) and `line`."""
    files_df = union_by_name(
        spark.read.text(path, wholetext=True).selectExpr(
            f"{report_no} AS report_no", "value"
        )
        for report_no, path in enumerate(paths, start=1)
    )
    return files_df.select("report_no", posexplode(split_records("value"))).selectExpr(
        "report_no", "bigint(pos) AS record_no", "col AS line"
    )
