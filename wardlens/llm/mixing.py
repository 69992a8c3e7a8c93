"""Sampling a corpus so that its tokens meet target shares of source, language and topic at once.

Documents are summed up into cells, one for each combination of categories. Iterative proportional
fitting then scales the cells' sampling probabilities to one margin after the other until they
settle, and each document is drawn with the probability of its cell. Only built-in functions are
used. The fitting works on the cells alone, so a hot source weighs no more than any other, and the
number of its tasks follows the number of cells and not the size of the corpus.
"""

import json
import logging
import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    element_at,
    expr,
    from_json,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlens.llm import frames
from wardlens.operators.joins import null_safe_join
from wardlens.operators.skew import join_summary
from wardlens.sources.scratch import intermediates, materialize

log = logging.getLogger(__name__)

# Weights by category, or an exponent that tempers the natural shares: 1 keeps them, 0 levels them.
Target = Mapping[str | None, float] | float

# Broad topics, and words that point to them.
TOPIC_WORDS = {
    "business": ["company", "customers", "investors", "market", "profit", "revenue"],
    "health": ["disease", "hospital", "medical", "patients", "symptoms", "treatment"],
    "law": ["copyright", "court", "lawsuit", "license", "licensed", "rights"],
    "science": [
        "experiment",
        "hypothesis",
        "physics",
        "research",
        "species",
        "theorem",
    ],
    "sport": ["championship", "coach", "league", "players", "season", "tournament"],
    "technology": ["api", "database", "password", "server", "software", "token"],
}
GENERAL_TOPIC = "general"

# The JVM looks single characters up in a table, but tries ranges one by one.
_WORD_PATTERN = f"[^{re.escape(string.whitespace + string.punctuation)}]+"
_ITERATIONS_PER_JOB = 3
_CELLS_PER_TASK = 100_000
# A probability is its cell's weight, but at most 1. This weight marks a cell that is taken whole.
_SATURATION_WEIGHT = 1e9


def profile(text: Column, topics: Mapping[str, Sequence[str]] = TOPIC_WORDS) -> Column:
    """For texts that come without them, a struct of `n_tokens` and `topic`.

    Tokens are the words between white space and punctuation. The topic is the one with the most
    distinct keywords in the text, written in small letters, in capitals or capitalised. It is the
    first listed on a tie, and `general` if there is none.
    """
    keywords = [word for words in topics.values() for word in words]
    spellings = [
        spell(word) for word in keywords for spell in (str.lower, str.upper, str.title)
    ]

    def topic(found: Column) -> Column:
        hits = [
            size(array_intersect(found, lit(list(words)))) for words in topics.values()
        ]
        hits = array(lit(0), *hits)
        best = array_position(hits, array_max(hits)).cast("int")
        return element_at(lit([GENERAL_TOPIC, *topics]), best)

    def describe(words: Column) -> Column:
        found = transform(
            array_intersect(words, lit(spellings)), lambda word: lower(word)
        )
        count = size(words).cast("long")
        label = frames.evaluate_once(found, topic)
        return struct(count.alias("n_tokens"), label.alias("topic"))

    return frames.evaluate_once(
        regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0), describe
    )


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tokens_column: str = "n_tokens",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each row's `probability` and whether it is `sampled`, in place of columns so named.

    `targets` maps the columns to balance to their target. The sample is expected to hold
    `keep_share` of the tokens, in the target shares of every column; see `calibrate`. No row is
    drawn twice. The draw is a hash of the id and `seed`, so a retried task repeats it, and rows
    with one id, or without any, share one draw.

    Null is a category like any other. A null or negative token count is 0, and an empty table gives
    an empty one. Texts are not read.
    """
    keys = {
        f"by_{place}": frames.quoted_col(name).cast("string")
        for place, name in enumerate(targets)
    }
    tokens = greatest(frames.quoted_col(tokens_column).cast("long"), lit(0))
    rows = frames.pack_columns(
        docs, id=frames.quoted_col(id_column), tokens=tokens, **keys
    )
    cells = rows.groupBy(*keys).agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("count")
    )
    cells = calibrate(cells, dict(zip(keys, targets.values())), keep_share).drop(
        "tokens"
    )
    draw = shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / 2**53
    probability = col("probability")
    return frames.unpack_columns(
        join_summary(rows, cells, list(keys), "id"),
        {"probability": probability, "sampled": draw < probability},
    )


def calibrate(
    cells: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tolerance: float = 1e-3,
    max_sweeps: int = 60,
) -> DataFrame:
    """Add a `probability` to cells that have `tokens` and a string column for each target.

    A category without a positive weight is left out. One with fewer tokens than its share asks for
    is taken whole, and the others make up for it in proportion. Cells without tokens get 0. Fitting
    ends when a sweep moves no probability by `tolerance`. Margins that contradict each other cannot
    all be met; then the last target comes closest.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "give at least one target, and a keep_share above 0 and at most 1"
        )
    with intermediates(cells.sparkSession, "raking") as store:
        cells = store(cells)
        count, tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        # Cells that lie in one partition pass all margins without a shuffle.
        tasks = max(1, math.ceil(count / _CELLS_PER_TASK))
        fitted = store(
            _with_token_targets(cells.coalesce(tasks), targets, keep_share, tokens or 0)
        )
        for _ in range(0, max_sweeps, _ITERATIONS_PER_JOB):
            fitted = fitted.coalesce(tasks)
            for _ in range(_ITERATIONS_PER_JOB):
                fitted = _run_raking_iteration(fitted, list(targets))
            fitted = store(fitted)
            if fitted.filter(
                f"abs(least(weight, 1D) - before) >= {tolerance}"
            ).isEmpty():
                break
        else:
            log.warning(
                "the sampling probabilities still moved after %d sweeps", max_sweeps
            )
        probability = F.round(least("weight", lit(1.0)), 9).alias("probability")
        return materialize(fitted.select(*cells.columns, probability), "probabilities")


def _with_token_targets(
    cells: DataFrame, targets: Mapping[str, Target], keep_share: float, all_tokens: int
) -> DataFrame:
    """Add the tokens wanted of each of a cell's categories, and the cell's first `weight`."""
    usable = col("tokens") > 0
    for key, target in targets.items():
        usable &= _target_weight(key, target) > 0
    cells = cells.withColumn("usable", usable)
    budget = keep_share * all_tokens
    result, taken_whole = cells, lit(False)
    for key, target in targets.items():
        margin = (
            cells.filter("usable").groupBy(key).agg(F.sum("tokens").alias("tokens"))
        )
        margin = margin.withColumn("share", _target_weight(key, target))
        result = null_safe_join(
            result, _allocate_token_budget(margin, key, budget), [key], "left"
        )
        taken_whole |= col(f"{key}_exhausted")
    first_weight = when(taken_whole, _SATURATION_WEIGHT).otherwise(keep_share)
    return result.withColumn("weight", when(col("usable"), first_weight).otherwise(0.0))


def _target_weight(key: str, target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.pow("tokens", lit(float(target)))
    named = {
        category: float(weight)
        for category, weight in target.items()
        if category is not None
    }
    weights = from_json(lit(json.dumps(named)), "map<string, double>")
    weight = when(col(key).isNull(), float(target.get(None, 0))).otherwise(
        weights[col(key)]
    )
    return coalesce(weight, lit(0.0))


def _allocate_token_budget(margin: DataFrame, key: str, budget: float) -> DataFrame:
    """Share out the budget over one row per category, giving none more than it has.

    Suppose the k scarcest categories are taken whole and the rest filled to one level of tokens per
    share. The highest such level, over all k, is the one that spends the budget exactly.
    """
    by_supply = Window.partitionBy(lit(0)).orderBy(expr("tokens / share"), key)
    scarcer = F.sum("tokens").over(by_supply) - col("tokens")
    rest = F.sum("share").over(Window.partitionBy(lit(0)).orderBy(desc("place")))
    return (
        margin.withColumns(
            {"left": budget - scarcer, "place": row_number().over(by_supply)}
        )
        .withColumn("level", col("left") / rest)
        .selectExpr(key, "tokens", "share * max(level) OVER (PARTITION BY 0) AS wanted")
        .selectExpr(
            key,
            f"least(wanted, tokens) AS {key}_goal",
            f"wanted >= tokens * (1 - 1e-9) AS {key}_exhausted",
        )
    )


def _run_raking_iteration(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Scale the weights to each margin in turn; `before` keeps the probabilities they had."""
    cells = cells.withColumn("before", expr("least(weight, 1D)"))
    for key in keys:
        # Cells that are taken whole cannot give more, so the others must close the gap.
        whole = f"sum(if(weight >= 1, tokens, 0)) OVER (PARTITION BY {key})"
        others = f"sum(if(weight < 1, tokens * weight, 0)) OVER (PARTITION BY {key})"
        plain = f"try_divide({key}_goal, {whole} + {others})"
        factor = f"coalesce(try_divide({key}_goal - {whole}, {others}), {plain})"
        scaled = f"weight * coalesce(greatest({factor}, {plain} / 2), 0)"
        cells = cells.withColumn(
            "weight", expr(f"least({scaled}, {_SATURATION_WEIGHT}D)")
        )
    return cells
