"""A lasting target of written tables, which every run of a job replaces or adds to.

The files of a database's tables lie in the session's warehouse, or in a folder given. A table has two
folders that are filled in turn: a run writes the one that is not in use, marks it as complete, and only
then switches the table to it. So a stop at any point leaves the old table readable, also from
another session or a new catalog, and there is never more than the present version and the one before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.sources import files


class TableStore:
    """Tables of one catalog database, stored as Parquet in its folder."""

    # Repeating text takes so little space that one file could hold millions of rows, which then one task alone would read.
    rows_per_file = 200_000

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        self.location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
        known = {t.tableName for t in spark.sql(f"SHOW TABLES IN `{database}`").collect()}
        for table in files.names(spark, self.location):
            if table.lower() not in known and self._version(table):
                self._show(table)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _version(self, table: str) -> int:
        """Number of the newest complete version; 0 if there is none."""
        return max(map(int, files.names(self.spark, f"{self.location}/{table}/_versions")), default=0)

    def _folder(self, table: str, version: int) -> str:
        return f"{self.location}/{table}/{'ab'[version % 2]}"

    def _show(self, table: str, schema=None) -> None:
        """Point the catalog's table at the newest complete version."""
        name, path = self.name(table), self._folder(table, self._version(table))
        if self.spark.catalog.tableExists(name):
            if schema is None or self.spark.table(name).schema == schema:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path, "parquet", schema, recursiveFileLookup="true")

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.mode("overwrite").option("maxRecordsPerFile", self.rows_per_file).parquet(folder)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Replace ``table`` with the rows of ``df`` and return the written table."""
        version = self._version(table) + 1
        self._write(df, self._folder(table, version))
        files.mark(self.spark, f"{self.location}/{table}/_versions/{version}")
        self._show(table, self.spark.read.parquet(self._folder(table, version)).schema)
        return self.read(table)

    def forget_previous(self, table: str) -> None:
        """Leave only the present rows of ``table`` on disk: what the version before held is overwritten by an empty table."""
        other = self._folder(table, self._version(table) + 1)
        if files.names(self.spark, other):
            self.read(table).limit(0).write.mode("overwrite").parquet(other)

    def append(self, table: str, df: DataFrame, batch: str) -> DataFrame:
        """Add the rows of ``df`` to the table, made if need be, once for each name of a ``batch``.

        The rows appear all at once. A batch that is there already is not written again, so a job
        that was stopped can run once more. Rows written before are not touched.
        """
        if not self._version(table):
            self.write(table, df.limit(0))
        folder = self._folder(table, self._version(table))
        if f"batch-{batch}" not in files.names(self.spark, folder):
            self._write(df, f"{folder}/_batch-{batch}")
            files.publish(self.spark, f"{folder}/_batch-{batch}", f"{folder}/batch-{batch}")
        self._show(table)
        return self.read(table)

    def holds(self, table: str, batch: str | None = None) -> bool:
        """Whether the table exists, and has the rows of ``batch``."""
        version = self._version(table)
        return version > 0 and (batch is None or f"batch-{batch}" in files.names(self.spark, self._folder(table, version)))

    def read(self, table: str) -> DataFrame:
        # Another session, such as that of a stream, may have added files.
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def tables(self) -> DataFrame:
        """Names of the tables in the database, lower case."""
        return (self.spark.sql(f"SHOW TABLES IN `{self.database}`")
                .where(~F.col("isTemporary"))
                .select(F.lower("tableName").alias("table_name")))


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table: its name and number of rows (repeats counted)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias(name_col), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionAll, parts)
