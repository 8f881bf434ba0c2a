"""Inspect the query plans and task metrics of a test by reading the Spark event log."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

_OUTPUT_ROWS_METRIC = "number of output rows"


class EventLog:
    """Reader for events logged after its creation, including those from checkpoints, writes and micro-batches."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext
        self._path = (
            Path(spark.conf.get("spark.eventLog.dir"))
            / f"{self._context.applicationId}.inprogress"
        )
        self._flush()
        self._start = self._path.stat().st_size

    def plans(self) -> str:
        """Return the physical plans of all queries as one string."""
        return "\n".join(
            event["physicalPlanDescription"]
            for event in self._events("SparkListenerSQLExecutionStart")
        )

    def largest_task_input(self) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        return max(
            (
                row_count
                for stage_counts in self.task_inputs().values()
                for row_count in stage_counts
            ),
            default=0,
        )

    def shuffled_rows(self) -> int:
        """Return the total number of shuffle records read across all tasks."""
        return sum(map(sum, self.task_inputs().values()))

    def task_inputs(self) -> dict[int, list[int]]:
        counts_by_stage = defaultdict(list)
        for event in self._events("SparkListenerTaskEnd"):
            if "Task Metrics" in event:
                counts_by_stage[event["Stage ID"]].append(
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
        return counts_by_stage

    def rows_from(self, pattern: str) -> int:
        """Return the total output rows of plan nodes whose description, including scan location, matches a regex."""
        accumulator_ids, nodes = set(), []
        for event_type in (
            "SparkListenerSQLExecutionStart",
            "SparkListenerSQLAdaptiveExecutionUpdate",
        ):
            nodes += [event["sparkPlanInfo"] for event in self._events(event_type)]
        for node in nodes:
            nodes += node["children"]
            if re.search(
                pattern,
                f"{node['simpleString']} {node['metadata'].get('Location', '')}",
            ):
                accumulator_ids |= {
                    metric["accumulatorId"]
                    for metric in node["metrics"]
                    if metric["name"] == _OUTPUT_ROWS_METRIC
                }
        task_updates = (
            event["Task Info"]["Accumulables"]
            for event in self._events("SparkListenerTaskEnd")
        )
        return sum(
            int(update["Update"])
            for updates in task_updates
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def _flush(self) -> None:
        self._context._jsc.sc().listenerBus().waitUntilEmpty()

    def _events(self, event_type: str) -> Iterator[dict]:
        self._flush()
        with self._path.open("rb") as log_file:
            log_file.seek(self._start)
            yield from (
                json.loads(line)
                for line in log_file
                if f'{event_type}"'.encode() in line[:100] and line.endswith(b"\n")
            )
