"""Checkpoint stage results so that an interrupted job can resume."""

import logging
import time
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import run_in_parallel
from skyledger.storage.folders import Location
from skyledger.storage.versioned import VersionedTable

log = logging.getLogger(__name__)


class StageStore:
    """Stage checkpoints for one run. A stage is complete once its table exists under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_retries: int = 2,
        pause_seconds: float = 10,
    ):
        self._spark = spark
        self._path = path
        self._retries = max_retries
        self._pause_seconds = pause_seconds

    def run(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's checkpointed result, computing it with retries if it is missing."""
        table = VersionedTable(self._spark, f"{self._path}/{name}")
        if table.exists():
            log.info("Stage %s is finished and is skipped", name)
            return table.read()

        def run_attempt() -> DataFrame:
            Location(
                self._spark, f"{table.path}/attempts/{uuid.uuid4().hex}"
            ).create_marker()
            return table.replace(compute())

        for _ in range(self._retries):
            try:
                return run_attempt()
            except Exception:
                log.warning("Stage %s failed and is tried again", name, exc_info=True)
                time.sleep(self._pause_seconds)
        return run_attempt()

    def run_all(self, **stages: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Run independent stages in parallel and return their results keyed by stage name."""
        tasks = [partial(self.run, name, compute) for name, compute in stages.items()]
        return dict(zip(stages, run_in_parallel(self._spark, *tasks)))

    def attempts(self, name: str) -> int:
        """Return the stage's total number of attempts across job restarts."""
        return len(Location(self._spark, f"{self._path}/{name}/attempts").names())
