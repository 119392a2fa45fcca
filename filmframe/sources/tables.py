"""Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmframe.runtime import map_concurrently, new_scratch_path, create_small_df
from filmframe.schemas import INPUT_TABLES, enforce_schema
from filmframe.sources.files import exists, has_committed_files


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``base_dir``. One job's output directory can be another's input."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table, enforcing ``schema`` if provided."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    df = spark.read.parquet(path)
    return df if schema is None else enforce_schema(df, schema, path)


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`filmframe.schemas.INPUT_TABLES` from ``input_dir``."""
    return read_table(spark, table_path(input_dir, name), INPUT_TABLES[name])


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Create or overwrite a table and return a DataFrame that reads the written files."""
    path = table_path(output_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a new table in the shared directory. Unlike a checkpoint, it supports column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession, name), name)


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently with :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], output_dir, name), tables
    )
    return dict(zip(tables, written_dfs, strict=True))


class AppendTable:
    """An append-only Parquet table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        seed_path: str | None = None,
    ):
        """Open the table. A new table is initialized from ``seed_path`` if available, or created empty."""
        self.spark = spark
        self.path = path
        self.schema = schema
        if not has_committed_files(spark, path):
            has_seed = seed_path is not None and has_committed_files(spark, seed_path)
            self.append(
                read_table(spark, seed_path, schema)
                if has_seed
                else create_small_df(spark, [], schema)
            )

    def read(self) -> DataFrame:
        """Read all rows written so far. Later appends are not visible in the returned DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing files."""
        df.select(*self.schema.names).write.mode("append").parquet(self.path)
