"""Publish loaded tables and their views to a schema in the Spark catalog.

Tables are external, with one partition per committed directory, so no data is copied. A session may
cache a table, but it fetches the partitions from the catalog on every query, so it sees later loads
without a refresh.

The views join each table to the ``finished_loads`` view, which exposes one version of the commit
log. That view is updated last, in a single statement, so each load becomes visible atomically.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tickmart.sources import files
from tickmart.sources.loads import (
    FactTable,
    CommitLog,
    PartitionWrite,
    TransactionalTable,
)
from tickmart.sources.tables import KeyedTable, partition_value

_OWNER_COMMENT_PREFIX = "Serves the loads listed in "
_COMMIT_VERSIONS_TABLE = "finished_load_versions"
_CURRENT_COMMIT_RELATION = "finished_loads"


class View(NamedTuple):
    """A SQL template with a ``{placeholder}`` for each source table."""

    sql: str
    tables: Mapping[str, TransactionalTable]

    def stored_tables(self) -> dict[str, TransactionalTable]:
        """Return the source tables and their tombstone tables, keyed by name."""
        source_tables = list(self.tables.values())
        source_tables += [
            table.withdrawn for table in source_tables if isinstance(table, FactTable)
        ]
        return {table.name: table for table in source_tables}


@dataclass(frozen=True)
class ServingSchema:
    """The catalog schema ``name`` that serves a lake's ``views``. Supports one writer at a time.

    Every table and view created here is tagged with a comment identifying the owning lake. Other
    objects in the schema are never altered or dropped.
    """

    spark: SparkSession
    name: str
    loads: CommitLog
    views: Mapping[str, View]

    def published(self) -> list[str]:
        """Return the names of this lake's views that exist in the schema."""
        owned_relations = self._contents(self._mark())
        return [name for name in self.views if name in owned_relations]

    def serves_another_lake(self) -> bool:
        return any(
            self._mark() not in info
            for info in self._contents(_OWNER_COMMENT_PREFIX).values()
        )

    def clear(self) -> None:
        """Drop the tables and views that any lake owns in this schema, keeping the data files."""
        for name, info in self._contents(_OWNER_COMMENT_PREFIX).items():
            self.spark.sql(
                f"DROP {'VIEW' if 'Type: VIEW' in info else 'TABLE'} {self.full(name)}"
            )

    def publish(self, view_names: Collection[str]) -> None:
        """Create the requested views and advance all published views to the latest commit."""
        existing, (version, committed) = (
            self._contents(self._mark()),
            self.loads.current(),
        )
        commit_sql = f"SELECT * FROM {self.full(_COMMIT_VERSIONS_TABLE)} WHERE version IN ({version})"
        new_views = [name for name in view_names if name not in existing]
        if not new_views and (
            not existing or commit_sql in existing.get(_CURRENT_COMMIT_RELATION, "")
        ):
            return
        if _COMMIT_VERSIONS_TABLE not in existing:
            location = self._location(f"{self.loads.table.path}_schema")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._quoted()} LOCATION {location}"
            )
            self._create_table(
                _COMMIT_VERSIONS_TABLE, self.loads.table, "version", "INT"
            )
        for name, table in self._tables_of([*new_views, *existing]).items():
            if name not in existing:
                self._create_table(name, table, "write_id", "STRING")
            writes = {write for write in committed if write.table_name == name}
            if added := writes - (
                self._partitions(table) if writes and name in existing else set()
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.full(name)} ADD {_format_partition_specs(table, added, ' ')}"
                )
        self.spark.sql(
            f"ALTER TABLE {self.full(_COMMIT_VERSIONS_TABLE)} ADD IF NOT EXISTS PARTITION (version = {version})"
        )
        if _CURRENT_COMMIT_RELATION in existing:
            self.spark.sql(
                f"ALTER VIEW {self.full(_CURRENT_COMMIT_RELATION)} AS {commit_sql}"
            )
        else:
            self._create_view(_CURRENT_COMMIT_RELATION, commit_sql)
        for name in new_views:
            sql, tables = self.views[name]
            self._create_view(
                name, sql.format(**{k: self._rows(t) for k, t in tables.items()})
            )

    def forget_superseded(self) -> None:
        """Drop partitions that the latest commit no longer references, keeping the data files.

        ``publish`` leaves them in place because queries planned earlier may still read them.
        """
        self.publish([])
        (version, committed), published = self.loads.current(), self.published()
        for name, table in self._tables_of(published).items():
            if stale := self._partitions(table) - committed:
                self.spark.sql(
                    f"ALTER TABLE {self.full(name)} DROP {_format_partition_specs(table, stale, ', ')}"
                )
        if published:
            partitions = self.spark.sql(
                f"SHOW PARTITIONS {self.full(_COMMIT_VERSIONS_TABLE)}"
            ).collect()
            if stale_specs := [
                f"PARTITION ({p})" for (p,) in partitions if p != f"version={version}"
            ]:
                self.spark.sql(
                    f"ALTER TABLE {self.full(_COMMIT_VERSIONS_TABLE)} DROP {', '.join(stale_specs)}"
                )

    def full(self, name: str) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"{self._quoted()}.{name}"

    def _quoted(self) -> str:
        return "`" + self.name.replace("`", "``") + "`"

    def _mark(self) -> str:
        return f"{_OWNER_COMMENT_PREFIX}{files.qualified(self.spark, self.loads.table.path)}."

    def _location(self, path: str) -> str:
        return _to_sql_literal(unquote(files.qualified(self.spark, path)))

    def _contents(self, prefix: str) -> dict[str, str]:
        """Return the metadata of each table and view whose comment starts with ``prefix``."""
        if not self.spark.catalog.databaseExists(self._quoted()):
            return {}
        tables = self.spark.sql(
            f"SHOW TABLE EXTENDED IN {self._quoted()} LIKE '*'"
        ).collect()
        return {
            t.tableName: t.information
            for t in tables
            if f"Comment: {prefix}" in t.information
        }

    def _tables_of(self, names: Collection[str]) -> dict[str, TransactionalTable]:
        view_tables = [
            view.stored_tables() for name, view in self.views.items() if name in names
        ]
        return {name: table for tables in view_tables for name, table in tables.items()}

    def _partitions(self, table: TransactionalTable) -> set[PartitionWrite]:
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.full(table.name)}"
        ).collect()
        values = [
            [*map(partition_value, path.split("/")), None] for (path,) in partitions
        ]
        return {
            PartitionWrite(table.name, write_id, part) for write_id, part, *_ in values
        }

    def _create_table(
        self, name: str, table: KeyedTable, partition_col: str, partition_type: str
    ) -> None:
        self.spark.sql(
            f"""CREATE TABLE {self.full(name)} ({table.columns}, {partition_col} {partition_type}) USING parquet
            PARTITIONED BY ({", ".join([partition_col, *table.partition_by])})
            LOCATION {self._location(table.path)} COMMENT {_to_sql_literal(self._mark())}"""
        )

    def _create_view(self, name: str, sql: str) -> None:
        self.spark.sql(
            f"CREATE VIEW {self.full(name)} COMMENT {_to_sql_literal(self._mark())} AS {sql}"
        )

    def _rows(self, table: TransactionalTable) -> str:
        """Build a subquery that selects the table's current rows."""
        rows_sql = self._finished_rows(table)
        if isinstance(table, FactTable):
            tombstones_sql = self._finished_rows(table.withdrawn)
            rows_sql = f"({table.without_withdrawn().format(stored=rows_sql, withdrawn=tombstones_sql)})"
        return f"(SELECT {', '.join(table.schema.names)} FROM {rows_sql})"

    def _finished_rows(self, table: TransactionalTable) -> str:
        """Build a subquery for committed rows, joining on partition columns to allow pruning."""
        partition_condition = "".join(
            f" AND string(t.{name}) <=> done.part" for name in table.partition_by
        )
        return f"""(SELECT * FROM {self.full(table.name)} AS t
            SEMI JOIN {self.full(_CURRENT_COMMIT_RELATION)} AS done
            ON done.table_name = '{table.name}' AND t.write_id = done.write_id{partition_condition})"""


def _format_partition_specs(
    table: TransactionalTable, writes: Collection[PartitionWrite], separator: str
) -> str:
    def format_spec(write: PartitionWrite) -> str:
        values = zip(["write_id", *table.partition_by], [write.write_id, write.part])
        return ", ".join(f"{name} = {_to_sql_literal(value)}" for name, value in values)

    return separator.join(f"PARTITION ({format_spec(write)})" for write in writes)


def _to_sql_literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
