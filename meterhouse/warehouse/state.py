"""Warehouse metadata that is persisted between runs."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

Days = set[date | None]


def encode_days(days: Collection[date | None] | None) -> list[str] | None:
    """Serialize dates for JSON. The null date of rows without a timestamp is an empty string."""
    return (
        None if days is None else sorted(day.isoformat() if day else "" for day in days)
    )


def decode_days(iso_dates: Iterable[str] | None) -> Days | None:
    return (
        None if iso_dates is None else {_decode_day(iso_date) for iso_date in iso_dates}
    )


def _decode_day(iso_date: str | None) -> date | None:
    return date.fromisoformat(iso_date) if iso_date else None


class Rejection(NamedTuple):
    """The reason a file version failed to load, with or without dialect detection."""

    version: str
    any_dialect: bool
    data_lines: int
    malformed_lines: int
    problem: str


@dataclass
class State:
    """Warehouse settings and progress. Holds a few values per calendar day and no personal data.

    Attributes:
        partitioned: Tables that are partitioned by date despite being small.
        external: Paths of read-only external tables, which are read in place.
        deleted_before: Raw partitions before this day are deleted, and mart dates before it frozen.
        anonymized_before: Raw partitions before this day contain no identifiers.
        stale_partitions: Raw partitions changed since they were last aggregated; None for all.
        stale_dates: Operation dates whose raw rows changed since the marts were written; None
            for all.
        built_through: The end date of the most recent refresh that replaced the marts.
        broken_rules: The rules that failed the last build; None before the first build.
        erased_dates: Operation dates for which the marts still include erased rows.
        marts_skip_bad_rows: Whether the marts were last published without the quarantined rows.
        unpublished_partitions: Raw partitions loaded since the marts were last published, and so
            not yet included in them; None before the first publication.
        extensions: User-defined columns, marts and rules; see ``models.extensions``.
        published_measures: The last published SQL for each measure of each user-defined mart.
        databases: The catalog databases in which the tables' views are registered.
        changes: The number of committed data changes.
        loaded_versions: The version, if any, of the file that each day was last loaded from.
        rejections: Rejection details for days whose file was rejected when it was last read.
    """

    partitioned: list[str] = field(default_factory=list)
    external: dict[str, str] = field(default_factory=dict)
    deleted_before: date | None = None
    anonymized_before: date | None = None
    stale_partitions: Days | None = None
    stale_dates: Days | None = None
    built_through: date | None = None
    broken_rules: list[str] | None = None
    erased_dates: Days = field(default_factory=set)
    marts_skip_bad_rows: bool = False
    unpublished_partitions: Days | None = None
    extensions: dict[str, object] = field(default_factory=dict)
    databases: list[str] = field(default_factory=list)
    published_measures: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    changes: int = 0
    loaded_versions: dict[date, str | None] = field(default_factory=dict)
    rejections: dict[date, Rejection] = field(default_factory=dict)

    _DAYS = ("deleted_before", "anonymized_before", "built_through")
    _DAY_SETS = (
        "stale_partitions",
        "stale_dates",
        "erased_dates",
        "unpublished_partitions",
    )

    def mark_stale(
        self, partitions: Collection[date], dates: Collection[date | None]
    ) -> None:
        """Mark partitions and operation dates as stale after raw rows were added or removed."""
        if self.stale_partitions is not None:
            self.stale_partitions = self.stale_partitions.union(partitions)
        if self.stale_dates is not None:
            self.stale_dates = self.stale_dates.union(dates)

    def is_frozen(self, operation_date: date | None) -> bool:
        """Return whether retention has deleted the source rows for this date's marts."""
        return bool(
            operation_date
            and self.deleted_before
            and operation_date < self.deleted_before
        )

    def to_json(self) -> dict:
        values = dict(vars(self))
        values.update(
            {name: values[name] and values[name].isoformat() for name in self._DAYS}
        )
        values.update({name: encode_days(values[name]) for name in self._DAY_SETS})
        for name in ("loaded_versions", "rejections"):
            values[name] = {
                day.isoformat(): value for day, value in values[name].items()
            }
        return values

    @classmethod
    def from_json(cls, values: dict) -> State:
        days = {name: _decode_day(values[name]) for name in cls._DAYS}
        day_sets = {
            name: decode_days(values[name]) for name in cls._DAY_SETS if name in values
        }
        versions = values.get("loaded_versions", {})
        rejections = values.get("rejections", {})
        file_metadata = {
            "loaded_versions": {
                _decode_day(day): version for day, version in versions.items()
            },
            "rejections": {
                _decode_day(day): Rejection(*details)
                for day, details in rejections.items()
            },
        }
        return cls(**{**values, **days, **day_sets, **file_metadata})
