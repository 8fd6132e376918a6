"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmill.sources.tables import create_small_table
from tests.comparing import to_sorted_rows, run_sql

# Names of the operators' intermediate and output columns, used to test for name collisions.
CLASHING_COLUMNS = (
    "key size lines line_hash n_lines dropped counts n_words n_tokens ids start end position row taken target host "
    "path rule verdict score label kept set_id component_id digest item_id contaminated lang_pred _salt _range"
).split()


def documents(
    spark, rows: Iterable[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, adding any ``CLASHING_COLUMNS`` not already in the schema."""
    df = create_small_table(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abdefghiklmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql_as_multiset(query: str, folder: str) -> Counter:
    return Counter(to_sorted_rows(run_sql(folder, query)))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
