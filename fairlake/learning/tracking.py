"""Experiment tracking for searches and their trials, backed by two append-only tables.

Trials use the run log schema, so the reports in ``operators.trials`` apply to them.
"""

import uuid
from collections.abc import Mapping
from dataclasses import asdict
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every

from fairlake.learning.settings import ForestSettings
from fairlake.operators.bounded import create_local_dataframe
from fairlake.operators.trials import FINISHED, RUN_LOG_SCHEMA, HYPERPARAMETER_TYPES
from fairlake.schema import TIMESTAMP, STRING, build_schema
from fairlake.sources.lake import Lake
from fairlake.sources.tables import AppendOnlyTable

RUNNING = "RUNNING"

# One event is logged when a search starts, and another after it saves its model.
SEARCH_EVENTS_SCHEMA = build_schema(
    experiment=STRING,
    run_id=STRING,
    run_name=STRING,
    fingerprint=STRING,
    run_status=STRING,
    model_path=STRING,
    logged_at=TIMESTAMP,
)


class Run(NamedTuple):
    """A search run. Its ``fingerprint`` identifies the input data and the trials it samples."""

    experiment: str
    run_id: str
    run_name: str
    fingerprint: str


def run_log_table(lake: Lake) -> AppendOnlyTable:
    return lake.log_table("experiments", "run_log", RUN_LOG_SCHEMA, key="trial_run_id")


class SearchTracker:
    """Tracks the status and trials of search runs in a lake."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self.searches = lake.log_table("experiments", "searches", SEARCH_EVENTS_SCHEMA)
        self.trials = run_log_table(lake)

    def open(self, experiment: str, run_name: str, fingerprint: str) -> Run:
        """Resume an unfinished run with the same name and fingerprint, or start a new one."""
        events_df = self.searches.read().filter(
            (col("experiment") == experiment)
            & (col("run_name") == run_name)
            & (col("fingerprint") == fingerprint)
        )
        status_df = events_df.groupBy("run_id").agg(
            every(col("run_status") == RUNNING).alias("open")
        )
        if unfinished_run := status_df.filter("open").first():
            return Run(experiment, unfinished_run.run_id, run_name, fingerprint)
        run = Run(experiment, uuid.uuid4().hex, run_name, fingerprint)
        self._log_event(run, RUNNING)
        return run

    def log_trials(
        self, run: Run, trials: Mapping[int, tuple[ForestSettings, float]]
    ) -> None:
        """Log each trial's hyperparameters and score. ``trials`` is keyed by trial number."""

        def build_row(trial: int, settings: ForestSettings, score: float) -> tuple:
            params = asdict(settings) | {"max_features": str(settings.max_features)}
            trial_run_id = uuid.uuid5(uuid.UUID(run.run_id), str(trial)).hex
            run_fields = run.experiment, run.run_id, run.run_name
            return (
                trial_run_id,
                *run_fields,
                trial,
                FINISHED,
                *map(params.get, HYPERPARAMETER_TYPES),
                score,
            )

        rows = [build_row(trial, *result) for trial, result in trials.items()]
        self.trials.append(
            create_local_dataframe(self._spark, rows, RUN_LOG_SCHEMA).coalesce(1)
        )

    def trials_of(self, run: Run) -> DataFrame:
        return self.trials.read().filter(col("run_id") == run.run_id)

    def close(self, run: Run, model_path: str) -> None:
        self._log_event(run, FINISHED, model_path)

    def _log_event(self, run: Run, status: str, model_path: str | None = None) -> None:
        event = (*run, status, model_path, datetime.now(UTC))
        self.searches.append(
            create_local_dataframe(self._spark, [event], SEARCH_EVENTS_SCHEMA)
        )
