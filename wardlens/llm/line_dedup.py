"""Removal of the lines that a site repeats on many of its pages, such as menus and footers.

Only built-in functions are used. Lines are counted as 64-bit hashes under (host, line), so a hot
host is spread over all tasks and a hot line is summed up before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from wardlens.llm import frames
from wardlens.operators.skew import join_summary

_TRIM_CHARS = " \t\r"


def drop_boilerplate_lines(
    docs: DataFrame,
    host: str | Column = "source",
    max_share: float = 0.02,
    min_pages: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Drop from each text the lines that stand on more than `max_share` of its host's pages.

    `host` is a column name or an expression such as `try_parse_url(url, 'HOST')`. A line must also
    be on `min_pages` pages, or a small site would lose everything. Lines end at line feeds and are
    compared without outer blanks; blank lines stay. The rest of a text is unchanged, and
    `n_lines` and `n_lines_dropped` are added in place of any columns so named.

    Every row is a page and stays, repeated rows too. Pages with a null host form one site. A null
    text stays null and has no lines, and an empty table gives an empty one. A long text costs a
    binary search for each line. A host's list of boilerplate is at most 1 / `max_share` times as
    long as its mean page, however many pages it has.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    host = frames.quoted_col(host) if isinstance(host, str) else host
    pages = frames.pack_columns(docs, host=host, text=frames.quoted_col(text_column))
    lines = split("text", "\n")
    sites = pages.groupBy("host").agg(count("*").alias("count"))

    distinct_lines = array_distinct(array_compact(transform(lines, _line_hash)))
    frequent = (
        pages.select("host", explode(distinct_lines).alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("on_pages"))
        .filter(col("on_pages") >= min_pages)
    )
    boilerplate = (
        join_summary(
            frequent, sites.withColumn("pages", col("count")), ["host"], "line"
        )
        .filter(col("on_pages") / col("pages") > max_share)
        .groupBy("host", col("pages").alias("count"))
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
    )

    def is_own(line: Column) -> Column:
        return ~frames.evaluate_once(
            _line_hash(line), lambda key: _is_in_sorted_array(key, col("boilerplate"))
        )

    cleaned = (
        join_summary(pages, boilerplate, ["host"], "text", "left")
        .withColumn("lines", lines)
        .withColumn("own", F.filter("lines", is_own))
    )
    total, own = (
        expr(f"coalesce(array_size({name}), 0L)") for name in ("lines", "own")
    )
    return frames.unpack_columns(
        cleaned,
        {
            text_column: array_join("own", "\n"),
            "n_lines": total,
            "n_lines_dropped": total - own,
        },
    )


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(_TRIM_CHARS))
    return frames.evaluate_once(
        trimmed, lambda content: when(content != "", xxhash64(content))
    )


def _is_in_sorted_array(wanted: Column, values: Column) -> Column:
    """Binary search in a sorted array; false where either is null."""

    def advance(place: Column, power: Column) -> Column:
        further = place + F.pow(lit(2), power).cast("int")
        return when(get(values, further) <= wanted, further).otherwise(place)

    powers = sequence(floor(log2(array_size(values))), lit(0), lit(-1))
    return coalesce(
        get(values, aggregate(powers, lit(0), advance)) == wanted, lit(False)
    )
