"""Managed Parquet tables whose storage moves between version folders.

Import targets are managed tables of one database, so SQL hooks can address them by plain name
(``TRUNCATE TABLE staged_jobs``). To undo an entry whose hooks may rewrite its target, the
table is first forked: its rows are copied into a fresh version folder and the table is pointed
at it with ``ALTER TABLE ... SET LOCATION``. Hooks and appends then only touch the new folder;
undoing the entry points the table back at the old one, which nothing has modified. Entries
without hooks append in place, which the output committer makes all-or-nothing per write; their
file listing is recorded first so a run stopped mid-write can be rebuilt from exactly the files
that were there before.

Tables that only ever grow, such as the job ledger, are kept in batches instead: each append is a partition with
a folder of its own, which one change of the table's metadata makes part of the table. Until then no reader sees it, and a
run that ends before leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The partition column of tables kept in batches, and its value for the rows that a table starts with.
BATCH = "append_batch"
FIRST_BATCH = "first"


class TableCatalog:
    """The managed tables of one database whose folders live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    @classmethod
    def create(cls, spark: SparkSession, root: str, database: str | None = None) -> "TableCatalog":
        """A new database whose tables are stored under ``root``."""
        database = database or f"proofdesk_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root.rstrip('/')}/db'")
        return cls(spark, root, database)

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)

    def table(self, name: str) -> DataFrame:
        """The rows of a table, without the column that tells its batches."""
        return self.spark.table(self.qualified(name)).drop(BATCH)

    def save(self, name: str, df: DataFrame) -> None:
        """Create (or replace) a managed table holding ``df``."""
        df.write.format("parquet").mode("overwrite").saveAsTable(self.qualified(name))

    def save_in_batches(self, name: str, df: DataFrame) -> None:
        """Create a managed table holding ``df`` that grows a batch at a time."""
        (df.withColumn(BATCH, F.lit(FIRST_BATCH)).write.format("parquet").partitionBy(BATCH)
           .saveAsTable(self.qualified(name)))

    def write_batch(self, name: str, df: DataFrame) -> str:
        """Write rows for a table kept in batches to a folder of their own, not yet part of it; returns the batch.

        Columns go by name. Those that ``df`` lacks get the default that the table declares for them, else NULL.
        """
        unknown = set(df.columns) - set(self.table(name).columns)
        if unknown:
            raise ValueError(f"{name} has no column {', '.join(sorted(unknown))}")
        batch = uuid.uuid4().hex
        written = self.qualified(f"{name}_{batch}")
        columns = ", ".join(f"`{c}`" for c in df.columns)
        self.spark.sql(f"CREATE TABLE {written} LIKE {self.qualified(name)} USING parquet LOCATION '{self._batch_root(name, batch)}'")
        try:
            self.spark.sql(f"INSERT INTO {written} PARTITION ({BATCH} = '{batch}') ({columns}) SELECT {columns} FROM {{rows}}",
                           rows=df)
        finally:
            self.spark.sql(f"DROP TABLE {written}")  # the files stay
        return batch

    def publish_batch(self, name: str, batch: str) -> None:
        """Make a written batch part of its table, by one change of metadata."""
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD PARTITION ({BATCH} = '{batch}') "
                       f"LOCATION '{self._batch_root(name, batch)}/{BATCH}={batch}'")

    def batch(self, name: str, batch: str) -> DataFrame:
        """The rows that a published batch added to its table."""
        return self.spark.table(self.qualified(name)).where(F.col(BATCH) == batch).drop(BATCH)

    def _batch_root(self, name: str, batch: str) -> str:
        return f"{self.root}/batches/{name}/{batch}"

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        raise KeyError(f"no location for {name}")

    def data_files(self, name: str) -> list[str]:
        """The table's current data files (metadata only; no rows are read)."""
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return sorted(self.table(name).inputFiles())

    def point_at(self, name: str, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")

    def new_version_path(self, name: str) -> str:
        return f"{self.root}/versions/{name}/{uuid.uuid4().hex}"

    def fork(self, name: str, empty: bool = False) -> str:
        """Copy the table into a new version folder, or start an empty one, and point the table at it;
        returns the old location, which stays untouched and can be restored with ``point_at``."""
        old = self.location(name)
        new = self.new_version_path(name)
        rows = self.table(name)
        if empty:
            rows = self.spark.createDataFrame([], rows.schema)
        rows.write.format("parquet").save(new)
        self.point_at(name, new)
        return old

    def rebuild(self, name: str, files: list[str]) -> None:
        """Point the table at a new version holding exactly the rows of ``files``."""
        new = self.new_version_path(name)
        schema = self.table(name).schema
        if files:
            self.spark.read.schema(schema).parquet(*files).write.format("parquet").save(new)
        else:
            self.spark.createDataFrame([], schema).write.format("parquet").save(new)
        self.point_at(name, new)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows by column name, in one write job.

        The order of columns plays no part; a column of the table that ``df`` lacks is filled with
        NULL, and one that the table lacks is refused.
        """
        target = self.table(name).schema
        unknown = set(df.columns) - set(target.names)
        if unknown:
            raise ValueError(f"{name} has no column {', '.join(sorted(unknown))}")
        df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in target.fields]).write.insertInto(self.qualified(name))

    def may_change(self, statement: str | None, name: str) -> bool:
        """Whether a SQL statement can change the rows of a table, by Spark's parse of it.

        Only statements that do nothing but insert into other tables are known not to.
        """
        if statement is None or not statement.strip():
            return False
        inserted = _insert_targets(self.spark._jsparkSession.sessionState().sqlParser().parsePlan(statement))
        return inserted is None or name.lower() in inserted

    @contextmanager
    def current(self) -> Iterator[None]:
        """Run SQL with this database as the current one, so plain table names resolve here."""
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous)

    def run_sql(self, statement: str | None) -> bool:
        """Run a SQL statement against this database; NULL or blank text runs nothing.

        Returns whether a statement ran.
        """
        if statement is None or not statement.strip():
            return False
        with self.current():
            self.spark.sql(statement).collect()
        return True

    def replace(self, name: str, df: DataFrame) -> None:
        """Make ``df`` the table's content by writing a new version folder and pointing the
        table at it, so ``df`` may read the table it replaces."""
        new = self.new_version_path(name)
        df.write.format("parquet").save(new)
        self.point_at(name, new)


def _insert_targets(plan) -> set[str] | None:
    """Names of the tables that a parsed statement inserts into; None if it does anything else."""
    kind = plan.getClass().getSimpleName()
    if kind == "InsertIntoStatement":
        return {plan.table().multipartIdentifier().last().lower()}
    if kind not in ("UnresolvedWith", "Union"):
        return None
    children = plan.children()
    found = [_insert_targets(children.apply(i)) for i in range(children.size())]
    return None if None in found else set().union(*found)
