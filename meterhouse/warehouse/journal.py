"""Write-ahead journal that lets a later run complete an interrupted warehouse change."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from meterhouse.storage import join
from meterhouse.warehouse.state import Days, State, decode_days, encode_days
from meterhouse.warehouse.tables import Table

STAGING = "_staging"
# The journal's file name in a staging folder records the status of the change.
DRAFT = "draft.json"
COMMITTED = "committed.json"
PUBLISHED = "published.json"
ABANDONED_FILE = "abandoned.json"


@dataclass(frozen=True)
class Replacement:
    """Describes the stored data that a table's staged rows replace.

    Attributes:
        dates: The stored dates to overwrite, or None for the whole table. Staged rows for other
            dates do not conflict with existing data and are appended.
        write_ids: The write job UUIDs that identify the staged files, regardless of location.
    """

    table: Table
    dates: Days | None
    write_ids: tuple[str, ...] = ()

    def emptied_marker(self, staging_folder: str) -> str:
        """Return the path of the marker file that records that the dates have been truncated.

        Once the marker exists, they must not be truncated again.
        """
        return join(staging_folder, f"{self.table.name}.emptied")


@dataclass
class Journal:
    """A change's staging folder, table replacements and resulting warehouse state."""

    folder: str
    state: State
    replacements: dict[str, Replacement] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.folder.rsplit("/", 1)[-1]

    def to_json(self) -> dict:
        tables = [
            {**asdict(replacement), "dates": encode_days(replacement.dates)}
            for replacement in self.replacements.values()
        ]
        return {"state": self.state.to_json(), "tables": tables}

    @classmethod
    def from_json(cls, folder: str, data: dict) -> Journal:
        replacements = [
            Replacement(
                Table(**item["table"]),
                decode_days(item["dates"]),
                tuple(item["write_ids"]),
            )
            for item in data["tables"]
        ]
        return cls(
            folder,
            State.from_json(data["state"]),
            {r.table.name: r for r in replacements},
        )
