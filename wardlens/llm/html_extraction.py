"""Main text extraction from web pages, using per-host voting to select the content container.

Scoring a single page is unreliable, for example when its comments are longer than its article.
Instead, each page votes for the path of its best container, Spark counts the votes by host, and a
second pass extracts the text using the winning paths. Votes are partially aggregated before the
shuffle, and only a few paths are retained per host.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from wardlens.llm import batches, frames
from wardlens.llm.page_outline import Outline
from wardlens.operators.skew import join_summary
from wardlens.sources.scratch import intermediates

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def extract_main_text(
    pages: DataFrame,
    min_vote_share: float = 0.25,
    min_votes: int = 2,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main `text`, `path` and `by_consensus`, replacing columns of the same name.

    A consensus path needs at least `min_votes` votes and `min_vote_share` of its host's votes. Text
    is extracted from the most-voted consensus path present in the page, with ties broken by
    ascending path, falling back to the page's own best container. Nested boilerplate such as ads,
    forms and comments is removed. Character references are decoded, whitespace within a block is
    collapsed to a single space, and blocks are separated by a blank line.

    Null, empty or boilerplate-only HTML produces empty text. Pages without a host do not vote and
    are processed independently. Duplicate rows each cast a vote, and empty input produces empty
    output. Pages are parsed in full regardless of size, nesting depth or malformed markup.
    """
    if not 0 < min_vote_share <= 1:
        raise ValueError("min_vote_share must be above 0 and at most 1")
    url = frames.quoted_col(url_column)
    packed = frames.pack_columns(
        pages, url=url, host=extract_host(url), html=frames.utf8_bytes(html_column)
    )
    best_path_udf = batches.sliced_udf(_find_best_paths, "string")
    votes = packed.where("host IS NOT NULL").select(
        "host", best_path_udf("html").alias("path")
    )
    with intermediates(pages.sparkSession, "votes") as store:
        vote_counts = votes.where("path IS NOT NULL").groupBy("host", "path")
        vote_counts = store(vote_counts.agg(count("*").alias("votes")))
        totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("count"))
        ranked = sort_array(collect_list(struct(-col("votes"), "path")))
        winners = (
            join_summary(
                vote_counts, totals.withColumn("voters", col("count")), ["host"], "path"
            )
            .where(f"votes >= {min_votes} AND votes / voters >= {min_vote_share}")
            .groupBy("host", col("voters").alias("count"))
            .agg(ranked["path"].alias("winners"))
        )
        packed = join_summary(packed, winners, ["host"], "url", "left")
    extract_udf = batches.sliced_udf(
        _extract_pages, from_arrow_type(_RESULT_TYPE).simpleString()
    )
    extracted = packed.withColumn("found", extract_udf("html", "winners"))
    return frames.unpack_columns(
        extracted, {field.name: col("found")[field.name] for field in _RESULT_TYPE}
    )


def _parse_outline(html: bytes) -> Outline:
    return Outline(html.decode("utf-8-sig", "replace"))


def _find_best_paths(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_outline(html).best_path() for html in pages.to_pylist()], pa.string()
    )


def _extract_pages(pages: pa.Array, winners: pa.Array) -> pa.Array:
    return pa.array(
        map(_extract_page, pages.to_pylist(), winners.to_pylist()), _RESULT_TYPE
    )


def _extract_page(
    html: bytes, winners: list[str] | None
) -> tuple[str, str | None, bool]:
    outline = _parse_outline(html)
    for path in winners or ():
        if (text := outline.text_at(path)) is not None:
            return text, path, True
    fallback_path = outline.best_path()
    return (
        (outline.text_at(fallback_path) if fallback_path else ""),
        fallback_path,
        False,
    )
