"""A pointer that says which files of a folder are valid.

A writer first writes its files, then publishes a new state that names them. Readers follow the latest state, so
they see all of a change or nothing of it, and files that a stopped writer left behind are never read. One writer
at a time may publish to a folder.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import Any

from pyspark.sql import SparkSession

from panelflow.sources import results

#: States that a writer leaves standing, for readers that have just looked them up.
KEPT = 4


class Versions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root}/_versions"
        self.own: list[str] = []

    def _numbers(self) -> list[int]:
        return sorted(int(name[:-5]) for name in results.names(self.spark, self.folder) if name.endswith(".json"))

    def latest(self) -> dict[str, Any]:
        """The latest published state; empty before the first."""
        numbers = self._numbers()
        return json.loads(results.read_text(self.spark, self._path(numbers[-1]))) if numbers else {}

    def publish(self, state: dict[str, Any]) -> None:
        """Make ``state`` the latest one, in a single step."""
        path = self._path((self._numbers() or [0])[-1] + 1)
        results.write_text(self.spark, f"{self.folder}/{uuid.uuid4().hex}.new", path, json.dumps(state))
        self.own.append(path)
        if len(self.own) > KEPT:
            results.remove(self.spark, self.own.pop(0))

    def _path(self, number: int) -> str:
        return os.path.join(self.folder, f"{number:012d}.json")
