"""Catalog views that give readers an atomic view of changes to the tables.

Each view lists its table's files at query time. Those files cannot be replaced atomically, so the
writer redirects the views with ``ALTER VIEW``, which a catalog applies atomically:

1. Each affected view is redefined over both the stored and the staged files. It returns the old
   rows until the single-row view ``published_change`` holds the change ID, and then the new ones.
2. That view is altered. This one command switches all views, including the raw table and ledger.
3. Only then are the old files deleted and the staged ones moved in, which affects no view's rows.
4. Each view is reset to its default definition.

A stale definition, which the writer cannot update or a query resolved just before an update, fails
instead of returning a partial table: after listing the data files, it opens a marker file that
exists only while the definition is valid.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from meterhouse.functions.dates import is_in_dates_sql
from meterhouse.schema import cast_expressions, empty_relation_sql
from meterhouse.session import in_parallel
from meterhouse.storage import join
from meterhouse.warehouse.folders import SCHEMA_FILE
from meterhouse.warehouse.journal import COMMITTED, STAGING, Journal, Replacement
from meterhouse.warehouse.tables import Table

SWITCH = "published_change"


def build_select_sql(table: Table, location: str, *extra_exprs: str) -> str:
    """Build a SELECT of a table's columns from the Parquet files at a location at query time."""
    return f"SELECT {', '.join([*cast_expressions(table.columns), *extra_exprs])} FROM parquet.{_quote_identifier(location)}"


class CatalogViews:
    """A set of views over the warehouse at a fully qualified root path.

    Args:
        database: The catalog database that holds the views. If omitted, they are global temporary
            views, shared by all sessions of this application.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self._spark = spark
        self._root = root
        self._owner = f"warehouse_{hashlib.sha256(root.encode()).hexdigest()[:16]}"
        self._is_lasting = bool(database)
        self._database = database or spark.conf.get("spark.sql.globalTempDatabase")

    def of(self, name: str) -> str:
        """Return the qualified view name for a table or model."""
        return (
            f"{self._database}.{name if self._is_lasting else f'{self._owner}_{name}'}"
        )

    def has(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self.of(name))

    def define(self, name: str, sql: str) -> None:
        """Create or alter a view. Replacing would drop it first, making it briefly unavailable."""
        if self.has(name):
            command = f"ALTER VIEW {self.of(name)}"
        elif self._is_lasting:
            command = f"CREATE VIEW {self.of(name)}"
        else:
            command = f"CREATE GLOBAL TEMPORARY VIEW {self._owner}_{name}"
        self._spark.sql(f"{command} AS {sql}")

    def claim(self) -> None:
        """Take ownership of the views, so that no other warehouse's writer switches them."""
        self._set_switch("")

    def are_claimed(self) -> bool:
        return (
            self.has(SWITCH)
            and self._spark.table(self.of(SWITCH)).first().owner == self._owner
        )

    def reserve(self, table: Table) -> None:
        """Create an empty placeholder view, if none exists, for later changes to update."""
        if not self.has(table.name):
            self.define(table.name, empty_relation_sql(table.columns))

    def show_folder(self, table: Table) -> None:
        """Define a table's default view over its folder, which must be fully published."""
        folder = join(self._root, table.name)
        self.define(
            table.name,
            _add_file_existence_guard(
                build_select_sql(table, folder), folder, SCHEMA_FILE
            ),
        )

    def switch_to(self, journal: Journal) -> None:
        """Atomically switch all views to a committed change, even a partially published one."""
        replacements = self._named(journal)
        if not replacements:
            return
        if not self.has(SWITCH):
            self.claim()

        def define_transition_view(replacement: Replacement) -> None:
            self.define(
                replacement.table.name, self._either_side(replacement, journal.name)
            )

        in_parallel(self._spark, define_transition_view, replacements)
        self._set_switch(journal.name)

    def settle(self, journal: Journal) -> None:
        """Restore the default view definitions once all of a change's files are in place."""
        in_parallel(
            self._spark, self.show_folder, [item.table for item in self._named(journal)]
        )

    def _named(self, journal: Journal) -> list[Replacement]:
        return [item for name, item in journal.replacements.items() if self.has(name)]

    def _set_switch(self, change_id: str) -> None:
        self.define(SWITCH, f"SELECT '{self._owner}' AS owner, '{change_id}' AS change")

    def _either_side(self, replacement: Replacement, change_id: str) -> str:
        """Build SQL that returns a table's old or new rows, depending on the switch view."""
        table = replacement.table
        staged_path = join(STAGING, change_id, replacement.table.name)
        predicates = [
            f"contains(_metadata.file_name, '{write_id}')"
            for write_id in replacement.write_ids
        ]
        is_new = f"{' OR '.join(predicates) or 'false'} AS _is_new"
        is_replaced = (
            "true"
            if replacement.dates is None
            else is_in_dates_sql(table.date_column, replacement.dates)
        )
        # List the staged folder first, so a file that is moved concurrently is never missed.
        # The glob still matches, and provides a schema, while the table's own folder is absent.
        locations = (staged_path, f"{{{join(staged_path, SCHEMA_FILE)},{table.name}}}")
        selects = (
            build_select_sql(table, join(self._root, location), is_new)
            for location in locations
        )
        union_sql = (
            f"SELECT * EXCEPT (_is_new) FROM ({' UNION ALL '.join(selects)}) AS files"
        )
        return (
            f"{_add_file_existence_guard(union_sql, self._root, STAGING, change_id, COMMITTED)}"
            f" WHERE if((SELECT change = '{change_id}' FROM {self.of(SWITCH)}),"
            f" _is_new OR NOT ({is_replaced}), NOT _is_new)"
        )


def _add_file_existence_guard(select_sql: str, *path_parts: str) -> str:
    """Make a query fail unless a file exists. The optimizer eliminates the join that opens it."""
    return f"{select_sql} ANTI JOIN binaryFile.{_quote_identifier(join(*path_parts))} ON false"


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
