"""Catalog tables whose contents are replaced as a whole in one commit.

A new version is written to its own folder; the table is then pointed at that
folder with one metadata change. Readers see the old version or the new one,
never a half-written mix, and the old folder stays readable until the switch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tally.operators.catalog import quote_identifier


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def commit_version(spark: SparkSession, table: str, contents: DataFrame, base_path: str) -> str:
    """Write ``contents`` as a new version under ``base_path`` and make it the
    table's data. Creates the table when absent. Returns the version folder."""
    version = f"{base_path.rstrip('/')}/v-{uuid.uuid4().hex}"
    contents.write.mode("errorifexists").parquet(version)
    point_table_at(spark, table, version)
    return version


def point_table_at(spark: SparkSession, table: str, location: str) -> None:
    """Make the Parquet data at ``location`` the table's contents (one
    metadata change), creating the table when absent."""
    name = quote_identifier(table)
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {name} SET LOCATION :location", args={"location": location})
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION :location", args={"location": location})
