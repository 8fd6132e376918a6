"""Read the input tables from a folder of Parquet tables or from a database."""

from collections.abc import Iterable
from functools import lru_cache, partial, reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ballotmill.elections import YEARS
from ballotmill.session import run_concurrently
from ballotmill.sources.database import Database
from ballotmill.sources.folders import SharedPath
from ballotmill.sources.schemas import get_schema

Source = str | Database

DATABASE_TABLES = (
    *(f"party_results_{year}" for year in YEARS),
    *(f"election_summary_{year}" for year in YEARS),
    "parties",
    "kraj_summary",
)


def table_path(folder: str, table: str) -> str:
    """Return a table's path in a source folder: either a Parquet file or a folder of Parquet files."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_raw_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table with its stored schema."""
    if isinstance(source, Database):
        return source.read(spark, table)
    return spark.read.schema(get_stored_schema(spark, source, table)).parquet(
        table_path(source, table)
    )


def get_stored_schema(spark: SparkSession, folder: str, table: str) -> StructType:
    """Return the schema of a table's files. Inference runs a Spark job, so it is cached until the files change."""
    path = SharedPath(spark, table_path(folder, table))
    return _infer_schema(spark, folder, table, path.exists() and path.signature())


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table and cast it to its declared schema, filling missing columns with null."""
    return cast_to_declared_schema(read_raw_table(spark, source, table), table)


def cast_to_declared_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``, filling missing columns with null."""
    df_columns = {name.lower() for name in df.columns}
    fields = (
        column.replace("`", "").split() for column in get_schema(table).split(", ")
    )
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in df_columns else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in fields
        )
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame for small, fixed-size data such as model parameters."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_results(
    spark: SparkSession, source: Source, years: Iterable[int] = YEARS
) -> DataFrame:
    """Read the raw votes per precinct and party, adding a ``year`` column."""
    return _read_yearly(spark, source, "party_results", years)


def read_summaries(
    spark: SparkSession, source: Source, years: Iterable[int] = YEARS
) -> DataFrame:
    """Read each municipality's location and turnout, adding a ``year`` column."""
    return _read_yearly(spark, source, "election_summary", years)


def read_parties(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``strana_id`` and ``party_name``, coalescing the two possible name columns."""
    name = F.coalesce("party_name", "název_strany")
    return read_table(spark, source, "parties").select(
        "strana_id", name.alias("party_name")
    )


def read_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Read region codes and names."""
    return read_table(spark, source, "kraj_summary")


def _read_yearly(
    spark: SparkSession, source: Source, table_prefix: str, years: Iterable[int]
) -> DataFrame:
    def read_year(year: int) -> DataFrame:
        return read_table(spark, source, f"{table_prefix}_{year}").selectExpr(
            f"{year:d} AS year", "*"
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(read_year, year) for year in sorted(set(years)))
        )
    )


@lru_cache(maxsize=256)
def _infer_schema(
    spark: SparkSession, folder: str, table: str, signature: object
) -> StructType:
    try:
        return spark.read.parquet(table_path(folder, table)).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # The folder exists but has no files yet, so fall back to the declared schema.
        return StructType.fromDDL(get_schema(table))


def _build_yearly_union_sql(table_prefix: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT {year} AS year, * FROM {table_prefix}_{year}" for year in YEARS
    )


RESULTS_SQL = _build_yearly_union_sql("party_results")
SUMMARIES_SQL = _build_yearly_union_sql("election_summary")
