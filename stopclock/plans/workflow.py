"""End-to-end pipeline from a raw feed to model-based route summaries, in resumable stages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from stopclock.models.forest import (
    DEFAULT_FOREST,
    Forest,
    ForestSettings,
    NoTrainingRowsError,
)
from stopclock.operators.features import add_all_features
from stopclock.operators.matching import Schedule, warn_if_unrelated
from stopclock.operators.route_reports import summarize_routes
from stopclock.plans.predictions import predict
from stopclock.plans.training import save_training_table, train_from_saved_table
from stopclock.sources.feed import Feed, FeedLike
from stopclock.storage.files import exists, read_marker, require_path, write_json
from stopclock.storage.tables import (
    DENSE_CODEC,
    new_scratch_path,
    save_table,
    scratch_scope,
)

STAGES = ("pings", "timetable", "matched", "features", "training", "model", "summary")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workflow:
    """Runs the ``STAGES`` in order, each saving its output in ``<output_dir>/<stage>`` for downstream stages.

    A stage's marker in ``<output_dir>/completed`` records completion only after its output is saved. Output not
    marked complete is overwritten, as is the output of every stage downstream of one that was rerun.
    """

    spark: SparkSession
    feed: Feed
    output_dir: str
    forest_settings: ForestSettings = DEFAULT_FOREST

    def run(self, stop_after: str = STAGES[-1]) -> None:
        """Run the incomplete stages as a single attempt, up to and including ``stop_after``."""
        if stop_after not in STAGES:
            raise ValueError(
                f"Unknown stage {stop_after!r}; the stages are {', '.join(STAGES)}"
            )
        attempt = 1 + max(self._record(stage).get("attempt", 0) for stage in STAGES)
        for stage in STAGES[len(self.finished()) : STAGES.index(stop_after) + 1]:
            marker = {
                "stage": stage,
                "stage_no": STAGES.index(stage) + 1,
                "attempt": attempt,
            }
            write_json(self.spark, self._record_path(stage), marker)
            with scratch_scope():
                marker["row_count"] = self._builders()[stage](self._path(stage))
            write_json(self.spark, self._record_path(stage), marker)
            _log.info("Finished %s", marker)

    def finished(self) -> list[dict]:
        """Return the stage markers in order, stopping at the first stage that is incomplete or older than its inputs."""
        markers: list[dict] = []
        for stage in STAGES:
            marker = self._record(stage)
            is_complete = "row_count" in marker and exists(
                self.spark, self._path(stage)
            )
            if not is_complete or (
                markers and marker["attempt"] < markers[-1]["attempt"]
            ):
                break
            markers.append(marker)
        return markers

    def output(self, stage: str) -> DataFrame:
        """Read a stage's output table. Raises ``FileNotFoundError`` if it is missing."""
        return self.spark.read.parquet(
            require_path(self.spark, self._path(stage), f"Output of stage {stage}")
        )

    def _builders(self) -> dict[str, Callable[[str], int]]:
        """Map each stage to a function that saves its output to a path and returns the row count."""

        def make_table_writer(
            build_df: Callable[[], DataFrame],
        ) -> Callable[[str], int]:
            return lambda path: _save_and_count(build_df(), path)

        return {
            "pings": make_table_writer(lambda: self.feed.pings(self.spark)),
            "timetable": make_table_writer(lambda: self.feed.timetable(self.spark)),
            "matched": make_table_writer(self._match),
            "features": make_table_writer(
                lambda: add_all_features(self.output("matched"))
            ),
            "training": lambda path: save_training_table(self.output("features"), path)[
                1
            ]["row_count"],
            "model": self._train,
            "summary": make_table_writer(self._summarize),
        }

    def _match(self) -> DataFrame:
        pings = self.output("pings")
        timetable = self.output("timetable")
        warn_if_unrelated(pings, timetable)
        return Schedule.of(timetable).match_and_store(pings, read_once=True)

    def _train(self, path: str) -> int:
        metrics = train_from_saved_table(
            self.spark, self._path("training"), path, self.forest_settings
        )
        if not metrics["train_rows"]:
            raise NoTrainingRowsError("No ping has a known delay to learn from")
        return 1

    def _summarize(self) -> DataFrame:
        return summarize_routes(
            predict(
                self.output("matched"), Forest.load(self.spark, self._path("model"))
            )
        )

    def _record(self, stage: str) -> dict:
        return read_marker(self.spark, self._record_path(stage)) or {}

    def _record_path(self, stage: str) -> str:
        return f"{self.output_dir}/completed/{stage}.json"

    def _path(self, stage: str) -> str:
        return f"{self.output_dir}/{stage}"


def run_workflow(
    spark: SparkSession,
    feed: FeedLike,
    output_dir: str | None = None,
    stop_after: str = STAGES[-1],
) -> DataFrame:
    """Run or resume the workflow, and return its completed stages with their row counts and attempt numbers."""
    workflow = Workflow(
        spark, Feed.of(feed), output_dir or new_scratch_path(spark, "workflow")
    )
    workflow.run(stop_after)
    return spark.createDataFrame(
        workflow.finished(), "stage string, stage_no int, row_count bigint, attempt int"
    )


def workflow_resume(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Run the workflow in two attempts: data preparation through the ``features`` stage, then modelling."""
    output_dir = output_dir or new_scratch_path(spark, "workflow")
    run_workflow(spark, feed, output_dir, stop_after="features")
    return run_workflow(spark, feed, output_dir)


def _save_and_count(rows: DataFrame, path: str) -> int:
    """Save a stage's table and return its row count, which is observed during the write."""
    observation = Observation()
    save_table(
        rows.observe(observation, count("*").alias("rows")), path, codec=DENSE_CODEC
    )
    return observation.get["rows"]
