"""Publishing views, parameterized SQL, listings and previews."""

from __future__ import annotations

import pytest

from tally.operators.catalog import list_tables, preview, publish_view, quote_identifier, sql_query
from tally.plans import record_jobs as rj


def test_publish_view_replaces_and_binds_parameters(spark):
    publish_view(spark.createDataFrame([(1,), (2,)], "x int"), "numbers_view")
    publish_view(spark.createDataFrame([(3,), (4,), (5,)], "x int"), "numbers_view")
    rows = sql_query(spark, "SELECT x FROM IDENTIFIER(:v) WHERE x > :lo", v="numbers_view", lo=3).collect()
    assert sorted(r.x for r in rows) == [4, 5]
    listed = list_tables(spark).where("tableName = 'numbers_view'").collect()
    assert [r.isTemporary for r in listed] == [True]


def test_optin_view_is_listed_as_temporary(spark, tiny_dir):
    rj.optin_sql_view(spark, tiny_dir, view="optin_check")
    row = spark.sql("SHOW TABLES").where("tableName = 'optin_check'").first()
    assert row.isTemporary


def test_preview_is_ordered_and_bounded(spark):
    df = spark.range(100).selectExpr("99 - id AS k")
    assert [r.k for r in preview(df, ["k"]).collect()] == list(range(20))
    plan = preview(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_identifiers_are_validated():
    assert quote_identifier("ns.table_1") == "`ns`.`table_1`"
    with pytest.raises(ValueError):
        quote_identifier("ns; DROP TABLE x")
