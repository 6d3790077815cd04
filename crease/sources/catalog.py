"""League tables in a catalog database: publish them once, then load them by database name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.tables import SCHEMAS, TABLE_NAMES, Tables


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def publish_database(spark: SparkSession, location: str, database: str) -> None:
    """Create ``database`` with the ten league tables, which stay where they are stored.

    The tables are external: no row is copied, and dropping one leaves its files alone. Fails if
    the database or one of its tables exists.
    """
    spark.sql(f"CREATE DATABASE {_quoted(database)}")
    for name in TABLE_NAMES:
        path = f"{location.rstrip('/')}/{name}.parquet"
        spark.catalog.createTable(_quoted(database, name), path, "parquet", SCHEMAS[name])


def load_database(spark: SparkSession, database: str, clean: bool = False) -> Tables:
    """The league tables of a catalog database, found by name whatever their case.

    Columns come in their declared order and types; further tables and columns are left out. A
    missing table or column raises a ``ValueError`` that names it.
    """
    stored = {row.tableName.lower(): row.tableName for row in spark.sql(f"SHOW TABLES IN {_quoted(database)}").collect()}
    frames = {}
    for name in TABLE_NAMES:
        if name not in stored:
            raise ValueError(f"database {database} has no table {name}")
        table = spark.table(_quoted(database, stored[name]))
        columns = {c.lower(): c for c in table.columns}
        missing = [f.name for f in SCHEMAS[name] if f.name not in columns]
        if missing:
            raise ValueError(f"table {database}.{name} has no column {', '.join(missing)}")
        frames[name] = table.select(
            *[F.col(_quoted(columns[f.name])).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]]
        )
    return Tables(frames, clean)


def loaded_tables(t: Tables) -> DataFrame:
    """Per table: its rows, its distinct rows (null equals null) and its columns."""

    def counted(name: str) -> DataFrame:
        table = t.raw[name]
        copies = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
        return copies.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.lit(len(table.columns)).alias("column_count"),
        )

    return reduce(DataFrame.unionByName, [counted(name) for name in TABLE_NAMES])


LOAD_CATALOG_DATABASE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, {len(SCHEMAS[name])} AS column_count"""
    for name in TABLE_NAMES
)
