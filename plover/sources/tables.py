"""Catalog tables: external tables over files, managed tables, and
``INSERT OVERWRITE``.

An *external* table is a view that parses the stored lines on every query, so it
copies nothing and dropping it leaves the files.  :func:`external_table` makes
one for this session, :func:`declare_external_tables` one in the catalog, where
every session finds it.  A *managed*
table is a catalog table.  With Hive support it is stored as SequenceFile, a
binary row format; without it, as Parquet.  ``INSERT OVERWRITE`` matches
columns by position and casts to the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How the external tables read a stored line: missing fields and \N are null.
PATENT_CITATIONS = r"""
SELECT nullif(get(fields, 0), r'\N') AS citing, nullif(get(fields, 1), r'\N') AS cited
FROM (SELECT split(line, ',') AS fields FROM parquet.`{files}`)"""
STARS_DATA = r"""
SELECT nullif(get(fields, 0), r'\N') AS name,
       CASE WHEN get(fields, 1) RLIKE r'^[+-]?[0-9]+\z' THEN try_cast(get(fields, 1) AS BIGINT) END AS distance
FROM (SELECT split(line, chr(1)) AS fields FROM parquet.`{files}`)"""


def external_table(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the named view ``name`` and return it as a table."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def declare_external_tables(spark: SparkSession, database: str, citation_files: str, star_files: str) -> list[str]:
    """Declare ``patent_citations (citing, cited)`` and ``tmp_stars_data (name,
    distance)`` in ``database`` over line tables stored as Parquet.  Returns the
    tables' names."""
    for name, query, files in (
        ("patent_citations", PATENT_CITATIONS, citation_files),
        ("tmp_stars_data", STARS_DATA, star_files),
    ):
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(files=files)}")
    return ["patent_citations", "tmp_stars_data"]


def null_counts(table: DataFrame, name: str) -> DataFrame:
    """For every column of a table, its rows and how many of them are null there."""
    nulls = (F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count")) for c in table.columns)
    counted = table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*nulls).alias("columns"))
    return counted.select("row_count", F.explode("columns").alias("c")).select(
        F.lit(name).alias("table_name"), "c.column_name", "row_count", "c.null_count"
    )


def has_hive_support(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def default_table_format(spark: SparkSession) -> str:
    return "sequencefile" if has_hive_support(spark) else "parquet"


def create_table(
    spark: SparkSession,
    name: str,
    schema: str,
    *,
    fmt: str | None = None,
    location: str | None = None,
) -> None:
    """``CREATE TABLE IF NOT EXISTS name (schema)``.

    ``fmt`` is ``sequencefile`` (needs Hive support) or any data source name;
    the default follows :func:`default_table_format`.  Without ``location``
    the table lives in the warehouse.
    """
    fmt = (fmt or default_table_format(spark)).lower()
    where = f" LOCATION '{location}'" if location else ""
    if fmt == "sequencefile":
        storage = "STORED AS SEQUENCEFILE"
    else:
        storage = f"USING {fmt}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) {storage}{where}")


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create database ``name`` unless it exists; its managed tables live under
    ``location``.  Returns the name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def insert_overwrite(df: DataFrame, name: str) -> DataFrame:
    """Replace the rows of table ``name`` with ``df`` (columns by position)."""
    df.write.insertInto(name, overwrite=True)
    return df.sparkSession.table(name)
