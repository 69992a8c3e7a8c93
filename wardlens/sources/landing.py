"""Read, deduplicate and parse file deliveries from the landing zone."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from wardlens.datasets import DATASETS
from wardlens.functions import delimited
from wardlens.functions.quoting import literal
from wardlens.functions.text import normalised_name
from wardlens.operators.columns import union_by_name, add_missing_columns
from wardlens.operators.sieve import filter_by_key_flags
from wardlens.session import bind_to_session, clone_session
from wardlens.sources.file_tree import read_file_content, list_tree
from wardlens.sources.filesystem import FileSystem

DELIVERY_SCHEMA = (
    "file_id bigint, file_path string, delivered_at timestamp, file_bytes binary"
)
DELIVERY_TABLE = "raw_files.parquet"
CORRECTION_TABLE = "raw_corrections.parquet"
DELIVERY_KEY = ["file_path", "file_id"]
ENCODING = "ISO-8859-1"
EXPECTED_FILES = [dataset.file_name for dataset in DATASETS]
SNAPSHOT_FOLDER = "hospitals_[^_/]*_[^_/]*"
RECORDS_PER_CHUNK = 10_000
# Spark buffers 4,096 rows per batch by default, which overflows when each row is a whole file.
WHOLE_FILE_READ_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "4"}

# Record validation errors. The first three prevent the whole file from loading.
NO_HEADER = "no_header"
OPEN_QUOTE = "open_quote"
TOO_MANY_FIELDS = "too_many_fields"
TOO_FEW_FIELDS = "too_few_fields"
# Error prefix for an unreadable file, followed by the cause.
UNREADABLE = "unreadable: "


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read a landing zone as one row per file delivery.

    `location` is a Parquet table of deliveries, a folder containing one as `raw_files.parquet`,
    or a directory tree of CSV files. A tree is only listed: its rows have `tree_root` instead of
    `file_bytes` until `with_bytes` reads the selected files.
    """
    fs = FileSystem(spark, location)
    root = fs.qualified(location)
    table_path = root if root.endswith(".parquet") else f"{root}/{DELIVERY_TABLE}"
    if fs.exists(table_path):
        deliveries = (
            clone_session(spark, WHOLE_FILE_READ_SETTINGS)
            .read.schema(DELIVERY_SCHEMA)
            .parquet(table_path)
        )
        return bind_to_session(spark, deliveries)
    if not fs.exists(root):
        raise FileNotFoundError(f"no landing zone at {root}")
    return list_tree(spark, root).selectExpr(
        "xxhash64(path, modified_micros, size) AS file_id",
        "path AS file_path",
        "timestamp_micros(modified_micros) AS delivered_at",
        f"{literal(root)} AS tree_root",
    )


def with_bytes(deliveries: DataFrame) -> DataFrame:
    """Load `file_bytes` if needed. Unreadable files get null bytes and a `read_error`."""
    if "tree_root" not in deliveries.columns:
        return add_missing_columns(deliveries, ["read_error"])
    content = read_file_content(col("tree_root"), col("file_path"))
    columns = {"file_bytes": content["bytes"], "read_error": content["error"]}
    return deliveries.withColumns(columns).drop("tree_root")


def union_deliveries(*sources: DataFrame) -> DataFrame:
    """Union deliveries from up to ten sources with independent ID sequences.

    The source index becomes the first decimal place of `file_id`, which avoids collisions and
    preserves ordering: delivery 17 of the second source becomes 17.1.
    """
    if len(sources) > 10:
        raise ValueError("at most ten sources of deliveries can be combined")
    return union_by_name(
        df.withColumn("file_id", expr(f"CAST(file_id + 0.{index} AS decimal(21, 1))"))
        for index, df in enumerate(map(with_bytes, sources))
    )


def snapshot_date(folder_name: Column) -> Column:
    """Convert `hospitals_04_2025` to `2025-04-01`, without validating or padding the parts."""
    return regexp_replace(folder_name, r"\Ahospitals_([^_]*)_([^_]*)\z", "$2-$1-01")


def filter_snapshot_files(deliveries: DataFrame) -> DataFrame:
    """Keep expected files directly under a snapshot folder and add snapshot and source columns."""
    file_name = _file_name()
    folder = _snapshot_folder()
    table_name = lower(translate(substring_index(file_name, ".csv", 1), "-", "_"))
    return deliveries.filter(_is_snapshot_file()).withColumns(
        {
            "snapshot_folder": folder,
            "snapshot_date": snapshot_date(folder),
            "source_file": file_name,
            "table_name": table_name,
        }
    )


def list_expected_files(deliveries: DataFrame) -> DataFrame:
    """List the seven expected files for each snapshot folder at any depth of a delivery path."""
    path_segments = deliveries.select(
        "file_path", posexplode(regexp_extract_all("file_path", lit("([^/]*)/"), 1))
    )
    folders = (
        path_segments.filter(col("col").rlike(rf"\A{SNAPSHOT_FOLDER}\z"))
        .selectExpr(
            "substring_index(file_path, '/', pos + 1) AS folder_path",
            "col AS snapshot_folder",
        )
        .distinct()
    )
    return folders.select(
        "*",
        snapshot_date(col("snapshot_folder")).alias("snapshot_date"),
        explode(lit(EXPECTED_FILES)).alias("source_file"),
    ).withColumn("file_path", concat_ws("/", "folder_path", "source_file"))


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each snapshot file."""
    return _deduplicate_deliveries(deliveries, F.max)


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the first delivery of each snapshot file."""
    return _deduplicate_deliveries(deliveries, F.min)


def parse_file_chunks(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery's bytes into chunks of records that can be processed in parallel.

    * `piece`: zero-based chunk index. Every file has at least one chunk, even if it is empty.
    * `records`: the raw text records in the chunk. The header is the file's first record.

    The other new columns are file-level metadata:

    * `problem`: why the file cannot be loaded, or null if it can.
    * `last_record`: the index of the last record, where the header is 0.
    * `row_count`: the record count excluding the header; null if the file cannot be loaded.
    * `header`: the original header fields; null if the header is missing or incomplete.
    * `column_names`: the normalised header fields, with `.1`, `.2` appended to duplicates.
    """
    prior_count_sql = "size(filter(slice(names, 1, place), other -> other = name))"
    add_suffix_sql = (
        f"(name, place) -> concat_ws('.', name, string(nullif({prior_count_sql}, 0)))"
    )
    unique_names_sql = (
        f"if(names = array_distinct(names), names, transform(names, {add_suffix_sql}))"
    )
    return (
        _split_into_chunks(deliveries)
        .withColumn("header", delimited.split_fields(col("header")))
        .withColumn("names", transform("header", normalised_name))
        .selectExpr(
            "* EXCEPT (names)",
            f"{unique_names_sql} AS column_names",
            "CASE WHEN problem IS NULL THEN last_record END AS row_count",
        )
    )


def parse_file_metadata(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery with the file-level columns from `parse_file_chunks`."""
    return parse_file_chunks(deliveries).filter("piece = 0").drop("piece", "records")


def explode_records(chunks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode chunks into one row per `record`, with its `record_no` and `passthrough_cols`.

    An empty chunk produces a single row with a null record.
    """
    records = chunks.selectExpr(
        *passthrough_cols, "piece", "posexplode_outer(records) AS (place, record)"
    )
    record_no_sql = f"piece * {RECORDS_PER_CHUNK}L + coalesce(place, 0) AS record_no"
    return records.selectExpr(*passthrough_cols, record_no_sql, "record")


def _split_into_chunks(deliveries: DataFrame) -> DataFrame:
    """Validate each file and split it into chunks of records.

    These steps avoid lambda functions so that whole-stage codegen can fuse them without copying
    entire files between operators. `problem` and `records` are produced by generators, which stops
    later filters and projections from being pushed into these steps, where they would split or
    copy the file again.
    """
    first_record = get("records", 0)
    last_record = try_element_at("records", lit(-1))
    problem = (
        when(isnotnull("read_error"), concat(lit(UNREADABLE), "read_error"))
        .when(first_record.isNull(), NO_HEADER)
        .when(delimited.ends_inside_quotes(last_record), OPEN_QUOTE)
        .when(delimited.has_record_wider_than("text", col("width")), TOO_MANY_FIELDS)
    )
    chunk_count = expr(f"int((size(records) - 1) DIV {RECORDS_PER_CHUNK}) + 1")
    chunk_records_sql = (
        f"slice(records, piece * {RECORDS_PER_CHUNK} + 1, {RECORDS_PER_CHUNK})"
    )
    return (
        with_bytes(deliveries)
        .withColumn("text", decode("file_bytes", ENCODING))
        .withColumn("records", delimited.split_records("text"))
        .withColumn(
            "header", when(~delimited.ends_inside_quotes(first_record), first_record)
        )
        .withColumn("width", delimited.field_count(col("header")))
        .select(
            "*",
            posexplode(array_repeat(problem, chunk_count)).alias("piece", "problem"),
        )
        .withColumn("last_record", expr("size(records) - 1L"))
        .selectExpr(
            "* EXCEPT (file_bytes, read_error, text, records, width)",
            f"explode(array({chunk_records_sql})) AS records",
        )
    )


def _deduplicate_deliveries(
    deliveries: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Keep one delivery per snapshot file, comparing only metadata to avoid shuffling bytes."""
    metadata = deliveries.filter(_is_snapshot_file()).select(
        *DELIVERY_KEY, "delivered_at"
    )
    selected_id = agg_func(struct("delivered_at", "file_id"))["file_id"].alias("chosen")
    path_stats = metadata.groupBy("file_path").agg(
        count("*").alias("count"), selected_id
    )
    key_flags = metadata.join(
        path_stats.filter("count > 1"), "file_path", "left"
    ).withColumn("wanted", expr("chosen IS NULL OR chosen = file_id"))
    return filter_by_key_flags(
        filter_snapshot_files(deliveries), key_flags, DELIVERY_KEY
    )


def _file_name() -> Column:
    return substring_index("file_path", "/", -1)


def _snapshot_folder() -> Column:
    return regexp_extract("file_path", rf"(?:\A|/)({SNAPSHOT_FOLDER})/[^/]*\z", 1)


def _is_snapshot_file() -> Column:
    return _file_name().isin(EXPECTED_FILES) & (_snapshot_folder() != "")
