"""Publish multiple data directories atomically as a single version.

Data is first written to an unreferenced directory. A small manifest is then renamed into place to
commit it as the current version. Nothing is overwritten or deleted, so a failed job leaves only
orphan files behind, and readers of older versions are unaffected.
"""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from lotbook.sources.files import resolve_hadoop_path, write_bytes

_MANIFESTS = "_versions"


class ConcurrentPublishError(RuntimeError):
    """Raised when another job has published since this job read its base version."""


@dataclass(frozen=True)
class Version:
    """A published snapshot of the directory ``path``. Version 0 means nothing is published yet."""

    spark: SparkSession
    path: str
    number: int
    manifest: dict[str, Any]

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> "Version":
        """Return the latest fully published version."""
        fs, pattern = resolve_hadoop_path(spark, f"{path}/{_MANIFESTS}/*.json")
        sorted_statuses = fs.globStatus(pattern)
        if not sorted_statuses:
            return cls(spark, path, 0, {})
        latest_path = sorted_statuses[-1].getPath()
        stream = fs.open(latest_path)
        try:
            manifest = json.loads(stream.readAllBytes())
        finally:
            stream.close()
        return cls(
            spark, path, int(latest_path.getName().removesuffix(".json")), manifest
        )

    def unused_folder(self) -> str:
        """Generate a unique directory name for the next version's data."""
        return f"v{self.number + 1:08d}-{uuid.uuid4().hex[:12]}"

    def publish_next(self, manifest: dict[str, Any]) -> "Version":
        """Publish ``manifest`` as the next version, failing if another job has published first."""
        manifest_dir = f"{self.path}/{_MANIFESTS}"
        temp_path = f"{manifest_dir}/{uuid.uuid4().hex}.draft"
        write_bytes(self.spark, temp_path, json.dumps(manifest, indent=1).encode())
        fs, final_path = resolve_hadoop_path(
            self.spark, f"{manifest_dir}/{self.number + 1:08d}.json"
        )
        if fs.exists(final_path) or not fs.rename(
            resolve_hadoop_path(self.spark, temp_path)[1], final_path
        ):
            raise ConcurrentPublishError(
                f"{self.path} has changed since version {self.number}"
            )
        return Version(self.spark, self.path, self.number + 1, manifest)
