"""Stored column properties, catalog databases and names that differ only in case."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crease.operators import batting
from crease.plans import jobs
from crease.sources import catalog
from crease.sources.tables import describe_table


def test_a_required_column_is_not_nullable(spark, tmp_path):
    schema = pa.schema([pa.field("Id", pa.int64(), nullable=False), pa.field("name", pa.string())])
    path = str(tmp_path / "with space.parquet")
    pq.write_table(pa.table({"Id": [1], "name": ["a"]}, schema=schema), path)
    assert describe_table("t", spark.read.parquet(path)) == [
        ("t", "Id", 1, "bigint", False), ("t", "name", 2, "string", True),
    ]


def test_analyses_read_the_same_from_a_database_as_from_files(spark, small_dir):
    database = f"League_{uuid.uuid4().hex}"
    catalog.publish_database(spark, small_dir, database)
    from_files = jobs.batter_season_stats(spark, small_dir)
    from_database = batting.batter_season_stats(catalog.load_database(spark, database.lower()))
    assert from_files.columns == from_database.columns
    assert from_files.exceptAll(from_database).count() == 0 == from_database.exceptAll(from_files).count()


def test_loading_names_what_a_database_lacks(spark, small_dir):
    database = f"league_{uuid.uuid4().hex}"
    catalog.publish_database(spark, small_dir, database)
    spark.sql(f"ALTER TABLE {database}.venue RENAME TO {database}.ground")
    with pytest.raises(ValueError, match="no table venue"):
        catalog.load_database(spark, database)
    spark.sql(f"CREATE VIEW {database}.VENUE AS SELECT venue_id, VENUE_NAME, country_name FROM {database}.ground")
    with pytest.raises(ValueError, match="no column city_name"):
        catalog.load_database(spark, database)


def test_a_rerun_on_the_same_folder_replaces_the_published_table(spark, small_dir, tmp_path):
    first = jobs.ingest_squads(spark, small_dir, str(tmp_path)).count()
    assert jobs.ingest_squads(spark, small_dir, str(tmp_path)).count() == first
