"""Persistent state for tracking job progress."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from siltless.runtime import storage
from siltless.runtime.storage import OwnedPath

_ENTRY_PATTERN = re.compile(r"(\d+)\.json")


class Journal:
    """A small JSON state document with atomic, crash-safe updates.

    Each save writes a new numbered file, and the highest number is the current state. Optimistic
    concurrency control makes a save fail if another writer has saved since the state was loaded.
    """

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._spark = spark
        self._folder = directory
        self._number = 0
        self._own_entries: list[OwnedPath] = []

    def load(self) -> dict:
        """Return the latest saved state, or an empty dict if there is none."""
        self._number = self._latest_number()
        if not self._number:
            return {}
        return json.loads(
            storage.read_text(self._spark, f"{self._folder}/{self._number}.json")
        )

    def save(self, state: dict) -> None:
        if self._latest_number() != self._number:
            raise RuntimeError(f"Another writer has changed {self._folder}")
        file_name = f"{self._number + 1}.json"
        entry = storage.create_file(
            self._spark, self._folder, file_name, json.dumps(state)
        )
        self._number += 1
        self._own_entries.append(entry)
        # Retain the previous entry in case a concurrent reader is about to open it.
        if len(self._own_entries) > 2:
            self._own_entries.pop(0).remove()

    def _latest_number(self) -> int:
        matches = map(
            _ENTRY_PATTERN.fullmatch, storage.list_dir(self._spark, self._folder)
        )
        return max((int(match[1]) for match in matches if match), default=0)
