"""Atomic publishing through versioned manifests.

A job writes its data to an unreferenced folder, then commits a small numbered JSON manifest that
points to it. Readers use the latest manifest, so an interrupted job has no visible effect.
Each root folder supports only one writer at a time.
"""

import json
import logging
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from stampcard.sources.filesystem import Location

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """A published manifest and its version number. Number 0 means nothing is published yet."""

    number: int = 0
    content: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Releases:
    """Reads and publishes the release manifests under ``root``."""

    spark: SparkSession
    root: str

    def _file(self, number: int) -> Location:
        return Location(self.spark, f"{self.root}/{self.file_name(number)}")

    @staticmethod
    def file_name(number: int) -> str:
        """Return the path of a release's manifest, relative to the root."""
        return f"releases/{number:010d}.json"

    @staticmethod
    def new_data_folder() -> str:
        """Return a unique data folder path for a new release, relative to the root."""
        return f"data/{uuid.uuid4().hex}"

    def current(self) -> Release:
        manifest_names = Location(self.spark, f"{self.root}/releases").names()
        if not manifest_names:
            return Release()
        number = int(manifest_names[-1].removesuffix(".json"))
        return Release(number, json.loads(self._file(number).read_text()))

    def publish(self, content: dict[str, Any], after: Release) -> Release:
        """Publish the release following ``after``. Raises ``FileExistsError`` if it exists."""
        release = Release(after.number + 1, content)
        self._file(release.number).create_text(json.dumps(content, indent=1))
        logger.info("published release %d of %s", release.number, self.root)
        return release
