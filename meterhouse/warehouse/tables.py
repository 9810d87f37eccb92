"""The table definition class and the core tables used by every load."""

from __future__ import annotations

from dataclasses import dataclass

from meterhouse.schema import LEDGER_COLUMNS, RAW_COLUMNS, Columns


@dataclass(frozen=True)
class Table:
    """A warehouse table, stored as a folder of Parquet files.

    Attributes:
        name: The name of the table's folder and view.
        columns: The table schema.
        date_column: The column used for partial overwrites, if any.
        partitioned: Whether the table is partitioned by date, so that overwriting one date does
            not rewrite the others. Small tables are best left unpartitioned and rewritten in full.
        bulk: Whether a single date can be too large for one task to write.
    """

    name: str
    columns: Columns
    date_column: str | None = None
    partitioned: bool = False
    bulk: bool = False


# One row per billed operation, with no primary key.
RAW = Table("raw_billing", RAW_COLUMNS, "partition_date", partitioned=True, bulk=True)

# One row per loaded day. A day that is recorded here is not read from the source again.
LEDGER = Table("processed_partitions", LEDGER_COLUMNS, "partition_date")

# Erased users, whose rows must never be re-ingested.
ERASED_USERS = Table("erased_users", {"user_id": "bigint"})

# Full raw rows that fail validation, with the names of their null columns. Once created, it is kept
# in sync with the raw table, so erasures and retention cutoffs apply to it too.
QUARANTINE = Table(
    "quarantined_billing",
    {**RAW_COLUMNS, "null_columns": "array<string>"},
    "partition_date",
)

# Rows that loads have removed from the raw table but the published marts still include, kept until
# the marts are next published. Erasure and retention apply to them too; see ``plans.coverage``.
SUPERSEDED = Table(
    "superseded_billing", RAW_COLUMNS, "partition_date", partitioned=True, bulk=True
)

# A Bloom filter of each raw partition's users. Once created, it is kept in sync with the raw table.
USER_INDEX = Table(
    "user_index",
    {"partition_date": "date", "words": "bigint", "word": "bigint", "bits": "bigint"},
    "partition_date",
    partitioned=True,
    bulk=True,
)
