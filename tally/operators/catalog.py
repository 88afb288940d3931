"""Publishing results for SQL: views, parameterized queries, table listings
and previews.

Names and values always travel as bound parameters or quoted identifiers,
never spliced into SQL text as raw strings.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.json import allow_repeated_fields

PREVIEW_ROWS = 20  # rows shown by a preview, as DataFrame.show() does

_PART = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def quote_identifier(name: str) -> str:
    """Backtick-quote a possibly dotted identifier, validating each part."""
    parts = name.split(".")
    for p in parts:
        if not _PART.match(p):
            raise ValueError(f"not a plain identifier: {name!r}")
    return ".".join(f"`{p}`" for p in parts)


def publish_view(df: DataFrame, name: str, shared: bool = False) -> None:
    """Name a lazy result as a temporary view, replacing any view of that name.

    The view is a named plan over the files that its input has now; see
    :func:`publish_live_view` for one that follows new files.
    ``shared=True`` publishes to ``global_temp`` for other sessions of the
    same application.
    """
    if shared:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)


def publish_live_view(spark: SparkSession, text: str, name: str) -> None:
    """Name the query ``text`` as a temporary view, replacing any view of that
    name. Spark plans the text anew for each query over the view, so files that
    have landed since then are read too."""
    allow_repeated_fields(spark)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} AS {text}")


def sql_query(spark: SparkSession, text: str, **params: Any) -> DataFrame:
    """Run SQL text with named parameter markers (``:name``) bound to ``params``.

    Table names are passed as parameters too, through ``IDENTIFIER(:name)``.
    """
    return spark.sql(text, args=params) if params else spark.sql(text)


def list_tables(spark: SparkSession, namespace: str | None = None) -> DataFrame:
    """Tables and temporary views: ``namespace, tableName, isTemporary``."""
    if namespace:
        return spark.sql(f"SHOW TABLES IN {quote_identifier(namespace)}")
    return spark.sql("SHOW TABLES")


def preview(df: DataFrame, order_by: Sequence[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """A repeatable preview: the first ``n`` rows in ``order_by`` order.

    Planned as a take-ordered (per-task top ``n``, then one small merge).
    """
    return df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create ``namespace`` when missing, optionally at ``location``."""
    stmt = f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)}"
    if location:
        stmt += " LOCATION :loc"
        spark.sql(stmt, args={"loc": location})
    else:
        spark.sql(stmt)
