"""A checkpoint journal that lets an interrupted job run resume at its first unfinished step."""

import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from starsift.clock import format_file_timestamp, utc_now
from starsift.parallel import run_concurrently
from starsift.sources.scratch import Staged, write_with_metrics
from starsift.sources.storage import Folder, resolve_folder
from starsift.sources.tables import Transaction

# Maps each step function to a flag or count of pending work. The function name is the step name.
Steps = Mapping[Callable[[], Any], bool | int]

_LATEST_FILE = "latest.json"
_FINISHED = "finished"


class Run:
    """A single job run. Its id, start time and settings are preserved across restarts.

    Use it as a context manager. The run is marked finished if the block exits without an error.
    """

    def __init__(self, spark: SparkSession, journal: Folder, entry: dict[str, Any]):
        self.spark = spark
        self.run_id: str = entry["run_id"]
        self.started_at = datetime.fromisoformat(entry["started_at"])
        self.stamp = format_file_timestamp(self.started_at)
        self.settings: dict[str, Any] = entry["settings"]
        self.name = f"{self.stamp}-{self.run_id}"
        self._journal = journal
        self._folder = Folder(journal.child(self.name))

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self.step(_FINISHED, lambda: utc_now().isoformat())

    @property
    def finished(self) -> bool:
        return self.did(_FINISHED)

    def did(self, name: str) -> bool:
        """Return whether any attempt completed the step."""
        return self._folder.exists(f"{name}.json")

    def transaction(self, purpose: str) -> Transaction:
        """Return a transaction that makes this run's write for `purpose` idempotent across restarts."""
        return Transaction(self._journal.child(purpose), self.run_id)

    def step(self, name: str, action: Callable[[], Any], force: bool = False) -> Any:
        """Run the action if it is unfinished or `force` is set; return its checkpointed JSON result.

        The action must be idempotent, since a crash just before the checkpoint causes it to rerun.
        """
        if force or not self.did(name):
            self._folder.write_json(f"{name}.json", action())
        return self._folder.read_json(f"{name}.json")

    def steps(self, steps: Steps) -> None:
        """Run independent steps concurrently, skipping those without pending work."""
        pending = [action for action, has_work in steps.items() if has_work]
        run_concurrently(
            self.spark,
            [partial(self.step, action.__name__, action) for action in pending],
        )

    def stage(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        force: bool = False,
        **totals: Column,
    ) -> Staged:
        """Run a step that materialises a table in the journal for later steps and attempts."""

        def materialise() -> dict[str, Any]:
            df = build_df()
            location = self._folder.child(f"{name}-{uuid.uuid4().hex}")
            metrics = write_with_metrics(df, location, **totals)
            return {
                "location": location,
                "schema": df.schema.toDDL(),
                "totals": metrics,
            }

        checkpoint = self.step(name, materialise, force)
        df = self.spark.read.schema(checkpoint["schema"]).parquet(
            checkpoint["location"]
        )
        return Staged(df, checkpoint["totals"])


class Journal:
    """Tracks the runs of a single job, with one run active at a time."""

    def __init__(self, spark: SparkSession, location: str, job_name: str):
        self.spark = spark
        self._folder = Folder(resolve_folder(spark, location).child(job_name))

    def latest(self) -> Run | None:
        if not self._folder.exists(_LATEST_FILE):
            return None
        return Run(self.spark, self._folder, self._folder.read_json(_LATEST_FILE))

    def interrupted(self) -> Run | None:
        """Return the latest run if it is unfinished, otherwise None."""
        run = self.latest()
        return run if run and not run.finished else None

    def resume_or_begin(self, run_id: str | None = None, **settings: Any) -> Run:
        """Resume the interrupted run with its original settings, or start a new one."""
        return self.interrupted() or self.begin(run_id, **settings)

    def begin(self, run_id: str | None = None, **settings: Any) -> Run:
        """Record a new run, or return the latest one if its id matches `run_id`."""
        previous_run = self.latest()
        if previous_run and previous_run.run_id == run_id:
            return previous_run
        started_at = utc_now()
        if previous_run:
            # File name timestamps have one-second precision and must be unique across runs.
            started_at = max(started_at, previous_run.started_at + timedelta(seconds=1))
        entry = {
            "run_id": run_id or uuid.uuid4().hex,
            "started_at": started_at.isoformat(),
            "settings": settings,
        }
        self._folder.write_json(_LATEST_FILE, entry)
        return Run(self.spark, self._folder, entry)
