"""Detect secrets in text using known patterns and character models that flag random strings.

The scan is a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wardlens.llm import frames
from wardlens.llm.character_models import ALPHABET_PATTERN, RandomnessModel

# Patterns for credential assignments, cloud access key ids and hexadecimal keys.
ASSIGNMENT_PATTERN = "(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = "[0-9a-f]{32,}"
MIN_ASSIGNED_CHARS = 8
RANDOM_KIND = "random"


def scan(
    docs: DataFrame,
    model: RandomnessModel,
    min_chars: int = 20,
    min_log_ratio: float = 8.0,
    text_column: str = "text",
    result_column: str = "secrets",
) -> DataFrame:
    """Add the secrets found in each full text as `result_column`, replacing it if it exists.

    The result is an array of (`start`, `end`, `kind`) structs with zero-based, half-open code point
    offsets, sorted by start and then by kind in the order below. Kinds are detected independently
    and may overlap.

    - `assign`: a password, secret, token or API key assigned a value of 8 or more characters,
      spanning from its name to the end of the value;
    - `access` and `hex`: an access key id, and 32 or more lower-case hexadecimal digits;
    - `random`: a run of `min_chars` or more key characters whose log-likelihood ratio (random
      string model versus identifier model) is at least `min_log_ratio` nats.

    A null or empty text has no secrets. Rows are independent, so duplicate rows, null ids and empty
    tables pass through. The cost is linear in the text length, plus O(n log n) for n matches.
    """
    text = frames.text_or_empty(text_column)

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_CHARS
        )

    def is_random(match: Column) -> Column:
        return model.log_likelihood_ratio(match) >= min_log_ratio

    spans_by_kind = {
        "assign": find_match_spans(text, ASSIGNMENT_PATTERN, has_long_value),
        "access": find_match_spans(text, ACCESS_KEY_PATTERN),
        "hex": find_match_spans(text, HEX_KEY_PATTERN),
        RANDOM_KIND: find_match_spans(
            text, f"{ALPHABET_PATTERN}{{{min_chars},}}", is_random
        ),
    }

    def to_sort_keys(spans: Column, kind_index: Column) -> Column:
        return transform(
            spans, lambda span: array(span["start"], kind_index, span["end"])
        )

    def to_secret_struct(key: Column) -> Column:
        kind = lit(list(spans_by_kind))[key[1]]
        return struct(key[0].alias("start"), key[2].alias("end"), kind.alias("kind"))

    sorted_keys = sort_array(
        flatten(transform(array(*spans_by_kind.values()), to_sort_keys))
    )
    return docs.withColumn(result_column, transform(sorted_keys, to_secret_struct))


def find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Return `start` and `end` of the leftmost, non-overlapping matches that satisfy `predicate`.

    Spark does not return match offsets, so they are computed as prefix sums of the lengths of the
    matches and the gaps between them. The pattern must not match an empty string.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        deltas = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        spans = zip_with(
            matches, frames.evaluate_once(deltas, _prefix_sums), build_span
        )
        return when(size(matches) > 0, array_compact(spans)).otherwise(array())

    def build_span(match: Column, end: Column) -> Column:
        span = struct((end - length(match)).alias("start"), end.alias("end"))
        return when(predicate(match), span) if predicate else span

    return frames.evaluate_once(
        regexp_extract_all(text, lit(pattern), 0), compute_spans
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling; appending one value at a time would be quadratic."""

    def add_shifted(sums: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(sequence(lit(0), floor(log2(size(values)))), values, add_shifted)
