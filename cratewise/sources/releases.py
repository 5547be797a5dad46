"""Atomic commits across multiple tables.

Each table in a release, or each of its partitions, has two slots. New data is written to the inactive slots, then a
small manifest records the live directories. Manifests alternate between two files, so an interrupted write leaves the
previous one in effect. If a writer fails at any point, readers see all old or all new tables, with no recovery needed.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from cratewise.sources import files

SLOT_COLUMN = "slot"

_publish_lock = threading.Lock()


def get_slot_dir(slot: int, partition: Mapping[str, Any] | None = None) -> str:
    """Return a slot's directory, relative to the table path."""
    return "/".join(
        f"{name}={value}"
        for name, value in {**(partition or {}), SLOT_COLUMN: slot}.items()
    )


@dataclass(frozen=True)
class Release:
    """A manifest of each table's ``live`` directories, with the writer's commit metadata in ``notes``."""

    number: int = 0
    live: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, release_path: str) -> Release:
        """Return the current release, or an empty one if none has been published."""
        manifests = filter(
            None,
            (
                files.read_json(spark, f"{release_path}/{index}.json")
                for index in (0, 1)
            ),
        )
        return cls(
            **max(manifests, key=lambda manifest: manifest["number"], default={})
        )

    @classmethod
    def publish(
        cls,
        spark: SparkSession,
        release_path: str,
        live_dirs: dict[str, list[str]],
        notes: dict[str, Any],
    ) -> None:
        """Commit the given directories as live. Other tables are unchanged; previous notes are discarded."""
        with _publish_lock:
            current_release = cls.latest(spark, release_path)
            new_release = cls(
                current_release.number + 1, current_release.live | live_dirs, notes
            )
            files.write_text(
                spark,
                f"{release_path}/{new_release.number % 2}.json",
                json.dumps(vars(new_release)),
            )

    def spare_slot(
        self, table_name: str, partition: Mapping[str, Any] | None = None
    ) -> int:
        """Return the inactive slot of a table or partition."""
        return int(get_slot_dir(0, partition) in self.live.get(table_name, ()))

    def beside(self, table_name: str, slot_dirs: Iterable[str]) -> list[str]:
        """Return the table's live directories, excluding the partitions covered by ``slot_dirs``."""
        replaced_partitions = {slot_dir.rpartition("/")[0] for slot_dir in slot_dirs}
        return [
            slot_dir
            for slot_dir in self.live[table_name]
            if slot_dir.rpartition("/")[0] not in replaced_partitions
        ]
