"""Keyed table version metadata: the folders in each version, and their serialization."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from datetime import datetime


class VersionUnavailable(LookupError):
    """The requested version has expired or never existed."""


@dataclass(frozen=True)
class BaseSnapshot:
    """A folder of rows bucketed by key. Any change takes precedence over a seeded row."""

    folder: str
    buckets: int
    is_seed: bool


@dataclass(frozen=True)
class Version:
    """A table version: a ``base`` snapshot with the ``changes`` folders applied on top.

    ``added`` is the folder containing the rows written by this version.
    """

    number: int
    time: datetime
    base: BaseSnapshot | None = None
    changes: tuple[str, ...] = ()
    added: str | None = None

    @property
    def folders(self) -> set[str]:
        return {self.base and self.base.folder, *self.changes, self.added} - {None}

    def successor(self, time: datetime, added: str | None) -> Version:
        changes = (*self.changes, added) if added else self.changes
        return Version(self.number + 1, max(time, self.time), self.base, changes, added)

    def rebased(self, old: Version, new: Version) -> Version:
        """Return this version rebased onto ``new``, or unchanged if it is not based on ``old``."""
        prefix_len = len(old.changes)
        if (self.base, self.changes[:prefix_len]) != (old.base, old.changes):
            return self
        return replace(
            self, base=new.base, changes=new.changes + self.changes[prefix_len:]
        )


EMPTY_VERSION = Version(0, datetime.min)


def serialize_versions(versions: Sequence[Version]) -> list[dict]:
    """Serialize versions, storing only ``time`` and ``added`` for append-only successors."""
    entries = []
    for previous, version in zip([EMPTY_VERSION, *versions], versions):
        entry = {"time": version.time.isoformat(), "added": version.added}
        if version != previous.successor(version.time, version.added):
            base = version.base and astuple(version.base)
            entry |= {
                "number": version.number,
                "base": base,
                "changes": version.changes,
            }
        entries.append(entry)
    return entries


def deserialize_versions(entries: Sequence[dict]) -> list[Version]:
    versions = [EMPTY_VERSION]
    for entry in entries:
        version = versions[-1].successor(
            datetime.fromisoformat(entry["time"]), entry["added"]
        )
        if "number" in entry:
            base = entry["base"] and BaseSnapshot(*entry["base"])
            changes = tuple(entry["changes"])
            version = replace(
                version, number=entry["number"], base=base, changes=changes
            )
        versions.append(version)
    return versions[1:]
