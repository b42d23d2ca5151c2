"""Run log that records the outcome of each job stage so a restart can skip completed stages."""

import json
import logging
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.folder import Folder

logger = logging.getLogger(__name__)

_RECORD_SCHEMA = (
    "run_id string, stage string, status string, counts map<string, bigint>, error string, "
    "recorded_at timestamp"
)


class RunLog:
    """Stage records for one run, stored as JSON files under ``output_dir/runs/RUN_ID``."""

    def __init__(self, spark: SparkSession, output_dir: str, run_id: str | None = None):
        self.run_id = run_id or uuid4().hex
        self._folder = Folder(spark, f"{output_dir}/runs/{self.run_id}")

    def finished(self, stage: str) -> bool:
        """Return whether the stage has succeeded in this run, including before a restart."""
        return self._folder.has(f"{stage}.json")

    def stage(self, name: str, stage_fn: Callable[[], Mapping[str, int]]) -> None:
        """Run a stage unless it has already succeeded, and record its counts or its error."""
        if self.finished(name):
            logger.info("run %s: skipping finished stage %s", self.run_id, name)
            return
        try:
            counts = stage_fn()
        except Exception as error:
            self._record(
                f"{name}.{uuid4().hex}", stage=name, status="failed", error=str(error)
            )
            raise
        self.succeeded(name, counts)

    def succeeded(self, stage: str, counts: Mapping[str, int]) -> None:
        """Mark a stage as succeeded and record its counts."""
        self._record(stage, stage=stage, status="succeeded", counts=dict(counts))

    def _record(self, file_name: str, **fields: object) -> None:
        now = datetime.now(timezone.utc).isoformat()
        line = json.dumps({"run_id": self.run_id, **fields, "recorded_at": now})
        self._folder.write_text(f"{file_name}.json", f"{line}\n")
        logger.info("%s", line)


def read_runs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stage records of all runs in an output directory."""
    return spark.read.json(
        f"{output_dir}/runs", _RECORD_SCHEMA, recursiveFileLookup=True
    )
