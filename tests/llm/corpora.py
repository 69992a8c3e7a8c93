"""Synthetic texts, DataFrame builders and reference helpers for the corpus tests."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlens.llm import queries
from wardlens.session import create_local_dataframe

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row doc id count found host lines own result spans tokens node _salt".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a sentence of random pseudo-words. Different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = (
        "an be cor da el fin go ha is jo ka lu mer no or pa qui ro sa tu".split()
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n\n",
    "one",
    "Two WORDS",
    "ÉCOLE école ß 😀😀 \u0085 中文 text \x1c \x00 end",
    "a" * 5000,
    "ab " * 3000,
    "same line\nsame line\n same line\n\n \n \nsame line\r\n",
    "#*$%&|<> <|endoftext|> it's 'tis",
    "\n".join(generate_text(seed, 60) for seed in range(4000)),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*INTERNAL_COLUMN_NAMES, "a.b"]}
    )


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def reference_rows_by_id(query_name: str, data_dir: str, table: str) -> dict:
    """Run a query's reference SQL in DuckDB and return the rows keyed by the first column."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return {
            row[0]: row
            for row in connection.sql(queries.get_reference_sql(query_name)).fetchall()
        }


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
