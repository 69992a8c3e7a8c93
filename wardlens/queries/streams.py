"""Queries that replay stored tables through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import holdings
from wardlens.queries.workspace import output_layer
from wardlens.sources import landing
from wardlens.sources.bronze import BronzeLayer
from wardlens.sources.scratch import create_scratch_folder
from wardlens.streaming import jobs, live
from wardlens.streaming.sources import replay


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files into bronze as they are delivered and re-delivered."""
    bronze = BronzeLayer(spark, create_scratch_folder(spark, "bronze"))
    job = jobs.load_bronze(f"{data_dir}/{landing.DELIVERY_TABLE}", bronze, read=replay)
    jobs.catch_up(job, create_scratch_folder(spark, "stream"))
    return holdings.get_stored_records(bronze).select(
        "file_path", "record_no", "file_id", "table_name", "snapshot_date", "fields"
    )


def stream_hospital_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hospital dimension from a stream of hospital rows."""
    return _replay_stream(spark, data_dir, live.DIMENSION)


def stream_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rating trend report as hospital rows arrive."""
    return _replay_stream(spark, data_dir, live.RATING_TRENDS).orderBy("snapshot_date")


def stream_rating_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a hospital's star rating drops, correcting alerts for late-arriving snapshots."""
    return _replay_stream(spark, data_dir, live.RATING_DROPS)


def stream_survey_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of patient survey rows and update the satisfaction fact."""
    return _replay_stream(spark, data_dir, live.SATISFACTION)


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine four measure streams that arrive at different times into one quality fact."""
    return _replay_stream(spark, data_dir, live.QUALITY)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily load volumes, missing IDs and late-arriving rows per table and snapshot."""
    return _replay_stream(spark, data_dir, live.LOAD_COUNTS)


def _replay_stream(
    spark: SparkSession, data_dir: str, table: live.LiveTable
) -> DataFrame:
    bronze = BronzeLayer(spark, data_dir)
    target = output_layer(spark, "live")
    output_table = table.catch_up(
        bronze, target, create_scratch_folder(spark, "stream"), read=replay
    )
    return output_table.read().drop("created_at", "bucket")
