"""End-to-end CLI tests, from a folder of CSV files to published tables and reports."""

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import JANUARY, file_path
from wardlens import datasets
from wardlens.cli import main
from wardlens.sources.tables import Layer


def test_pipeline_runs_end_to_end(spark, tmp_path, capsys):
    def run(*command: str, locations: str) -> int:
        return main(
            [*command, *(f"--{name}={tmp_path / name}" for name in locations.split())]
        )

    csv_path = tmp_path / "raw" / file_path(datasets.HOSPITALS)
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text(
        "Facility ID,State,Hospital overall rating\n1,UT,5\n2,ut,2\n3,CO,N/A\n"
    )

    assert run("build", locations="raw bronze silver gold") == 0
    stdout = capsys.readouterr().out
    assert stdout.count(": ok") == 20
    assert "bronze.hcahps_hospital files_skipped: 1\n" in stdout
    assert "gold.fact_hospital_ratings avg_rating: 3.5\n" in stdout

    assert run("reports", f"--target={tmp_path}/reports", locations="gold") == 0
    top_states = (tmp_path / "reports" / "top_states" / "top_states.csv").read_text()
    assert top_states.splitlines()[1:] == ['"Ut","2","3.5","1"']

    assert run("register", "--database=command_line", locations="gold") == 0
    assert spark.table(f"command_line.{datasets.SCORECARD}").count() == 3
    assert (
        main(["reports", "--database=command_line", f"--target={tmp_path}/by-name"])
        == 0
    )
    assert (
        tmp_path / "by-name" / "top_states" / "top_states.csv"
    ).read_text() == top_states

    assert (
        run(
            "publish",
            f"--target={tmp_path}/to-{{layer}}",
            locations="bronze silver gold",
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/to-gold/gold/{datasets.SCORECARD}").count() == 3
    )

    query_args = ["query", "report_rating_trends", f"--data={tmp_path}/bronze"]
    assert main([*query_args, f"--output={tmp_path}/trends"]) == 0
    assert run("stream", "rating_trends", locations="bronze target checkpoint") == 0
    streamed_df = (
        Layer(spark, f"{tmp_path}/target").read("rating_trends").drop("created_at")
    )
    for trends_df in (spark.read.parquet(f"{tmp_path}/trends"), streamed_df):
        assert_same_rows(trends_df, [(JANUARY, 3.5, 2, 1)])


def test_query_writes_tables_to_target_only_if_supported(spark, odd_dir, tmp_path):
    locations = [f"--data={odd_dir}", f"--target={tmp_path}"]
    assert main(["query", "silver_quality_checks", *locations]) == 0
    failed_df = spark.read.parquet(f"{tmp_path}/failed_checks")
    assert (
        failed_df.filter(
            "check_name = 'id_format' AND failing_row LIKE '%1234567%'"
        ).count()
        > 0
    )
    with pytest.raises(SystemExit, match="takes no --target"):
        main(["query", "report_top_states", *locations])


@pytest.mark.usefixtures("spark")
def test_failed_tables_cause_nonzero_exit_code(tmp_path, capsys):
    assert (
        main(["gold", f"--silver={tmp_path}/nowhere", f"--gold={tmp_path}/gold"]) == 1
    )
    assert capsys.readouterr().out.count("failed: no finished table") == 5


def test_list_prints_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert "report_top_states: List the ten states" in capsys.readouterr().out
