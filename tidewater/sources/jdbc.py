"""Relational databases over JDBC: reads, pushed-down queries, parallel reads, appends.

URLs and credentials are always arguments. A parallel read splits an integer
column into ``num_partitions`` strides between the bounds; the bounds only
set the strides, so rows outside them land in the first or last slice and
nothing is filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _props(user: str | None, password: str | None, driver: str | None, extra: dict | None) -> dict[str, str]:
    props = dict(extra or {})
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def read_table(
    spark: SparkSession, url: str, table: str, user: str | None = None, password: str | None = None,
    driver: str | None = None, fetch_size: int = 10_000, extra: dict | None = None,
) -> DataFrame:
    """Read a whole database table."""
    props = _props(user, password, driver, extra)
    props["fetchsize"] = str(fetch_size)
    return spark.read.jdbc(url, table, properties=props)


def read_query(
    spark: SparkSession, url: str, query: str, user: str | None = None, password: str | None = None,
    driver: str | None = None, extra: dict | None = None,
) -> DataFrame:
    """Run ``query`` inside the database as a subquery and read only its result."""
    props = _props(user, password, driver, extra)
    return spark.read.jdbc(url, f"({query}) AS pushed", properties=props)


def read_partitioned(
    spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int, num_partitions: int,
    fetch_size: int = 10_000, user: str | None = None, password: str | None = None, driver: str | None = None,
    extra: dict | None = None,
) -> DataFrame:
    """Parallel read in ``num_partitions`` strides of an integer column."""
    props = _props(user, password, driver, extra)
    props["fetchsize"] = str(fetch_size)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=num_partitions, properties=props
    )


def append_table(
    df: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
    driver: str | None = None, column_types: str | None = None, extra: dict | None = None,
) -> None:
    """Append rows to a database table, creating it if absent; never removes rows.

    ``column_types`` (for example ``"name VARCHAR(64)"``) sets the database
    types used when the table is created.
    """
    props = _props(user, password, driver, extra)
    if column_types:
        props["createTableColumnTypes"] = column_types
    df.write.jdbc(url, table, mode="append", properties=props)


MEMBERS_PER_GENDER_QUERY = 'SELECT gender, COUNT(*) AS n, AVG(CAST(age AS DOUBLE)) AS mean_age FROM member GROUP BY gender'
