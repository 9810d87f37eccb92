"""Track which version of each daily file has been validated, to avoid rereading unchanged files.

A *version* is the metadata a source provides without transferring the file: its size, and its
modification time or ETag. A version's validation result is committed with the load that produced
it. Later runs only need to compare versions to detect that a rejected file is unchanged, or that a
loaded file was reissued, as happens while today's file is still being appended to.

The version is fetched before the file is read, so a file modified in between counts as changed in
the next run and is never mistaken for the validated version. If a source provides no versions, its
files are read whenever they are pending and never count as reissued.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from meterhouse.sources.daily_files import DailyFile, Source
from meterhouse.sources.scan import FileCheck
from meterhouse.warehouse import Warehouse
from meterhouse.warehouse.state import Rejection, State


def record_file_checks(
    state: State,
    source: Source,
    files: Sequence[DailyFile],
    checks: Sequence[FileCheck],
) -> None:
    """Record the results for files that were read. Files that could not be read are retried."""
    versions = {file.day: file.version for file in files}
    for check in checks:
        if not check.found:
            continue
        day, version = check.day, versions[check.day]
        state.rejections.pop(day, None)
        if check.readable:
            state.loaded_versions[day] = version
        elif version:
            counts = check.data_lines, check.malformed_lines
            state.rejections[day] = Rejection(
                version, source.any_dialect, *counts, check.problem
            )


def known_rejections(
    state: State, source: Source, files: Sequence[DailyFile]
) -> dict[date, FileCheck]:
    """Return stored results for files already rejected with the same version and dialect setting."""
    return {
        file.day: FileCheck(
            file.day, rejection.data_lines, rejection.malformed_lines, rejection.problem
        )
        for file in files
        if (rejection := state.rejections.get(file.day))
        and (rejection.version, rejection.any_dialect)
        == (file.version, source.any_dialect)
    }


def reissued_rejected_days(state: State, source: Source) -> set[date]:
    """Return the days whose rejected file has since been replaced and may now load."""
    files = [file for file in source.find(state.rejections) if not file.problem]
    return {file.day for file in files} - known_rejections(state, source, files).keys()


def reissued_days(warehouse: Warehouse, files: Sequence[DailyFile]) -> set[date]:
    """Return the days among these already loaded files whose version has changed since loading.

    A day with no stored version, e.g. after a restore, is assumed to be up to date and its version
    is recorded for future checks. Missing files and days expired by retention are skipped, leaving
    their rows unchanged.
    """
    state = warehouse.state()
    current = {
        file.day: file.version
        for file in files
        if file.version and not state.is_frozen(file.day)
    }
    untracked = {
        day: version
        for day, version in current.items()
        if not state.loaded_versions.get(day)
    }
    if untracked:
        with warehouse.change() as change:
            change.state.loaded_versions.update(untracked)
    return {
        day
        for day in current.keys() - untracked
        if state.loaded_versions[day] != current[day]
    }
