"""Named row counters for any stage of a stream, and a log of their counts that survives restarts.

A counter is a Spark observed metric, so it neither modifies rows nor needs an extra scan. It appears in
Spark's own progress reports. `tideweir.streaming.runner.run_stream` also records each batch's counts in a
`ProgressLog`, under the batch token and before Spark commits the batch, so none is lost or counted twice.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, lit

from tideweir.sinks.tables import AppendTable

MILESTONE_RECORDS = 1_000

_PROGRESS_LOG_SCHEMA = """
    run_no int, batch string, counter string, records bigint, total_records bigint, milestone boolean,
    logged_at timestamp
"""

log = logging.getLogger(__name__)


def observe_record_count(
    df: DataFrame, name: str, condition: Column | bool = True
) -> DataFrame:
    """Attach the observation ``name``, whose ``records`` metric counts the rows matching ``condition``."""
    return df.observe(name, count_if(lit(condition)).alias("records"))


class ProgressLog:
    """A table of each counter's ``records`` and ``total_records`` per batch. Each run starts with zero-count rows.

    ``milestone`` is true, and a message is logged, for the batch in which a counter's total first reaches
    that threshold.
    """

    def __init__(
        self, spark: SparkSession, path: str, milestone: int = MILESTONE_RECORDS
    ):
        self._table = AppendTable(spark, path, _PROGRESS_LOG_SCHEMA)
        self._milestone = milestone
        self.this_run: dict[str, int] = {}

    def counted(
        self, stream: DataFrame, name: str, condition: Column | bool = True
    ) -> DataFrame:
        """Register a counter with this log and attach it to ``stream`` using `observe_record_count`."""
        if name in self.this_run:
            raise ValueError(f"the counter {name!r} is attached already")
        self.this_run[name] = 0
        return observe_record_count(stream, name, condition)

    def open_run(self) -> None:
        """Start a new run with zero counts, so that it is reported even if there is no input."""
        self.this_run = dict.fromkeys(self.this_run, 0)
        self._append(self.this_run, None, self._table.notes().get("run_no", 0) + 1)

    def measure(self, batch_df: DataFrame) -> dict[str, int]:
        """Materialise a micro-batch, which the caller must have cached, and return the observed counts.

        Every action on a batch re-evaluates its counters, and some actions stop early. A full pass therefore
        runs first, and all later actions read from the cache.
        """
        batch_df.write.format("noop").mode("append").save()
        spark = self._table.spark
        query = spark.streams.get(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        # Read the metrics directly: the progress report only follows the commit, when a crash would lose it.
        metrics = query._jsq.streamingQuery().lastExecution().observedMetrics()
        return {
            name: metrics.apply(name).getLong(0) if metrics.contains(name) else 0
            for name in self.this_run
        }

    def record(self, counts: Mapping[str, int], token: str) -> None:
        """Add a batch's counts to the totals, unless that batch has already been recorded."""
        if not self._table.has(token):
            self._append(counts, token, self._table.notes().get("run_no", 1))
            self.this_run = {
                name: run_total + counts[name]
                for name, run_total in self.this_run.items()
            }

    def read(self) -> DataFrame:
        return self._table.read()

    def by_run(self) -> DataFrame:
        """Aggregate the log to one row per ``run_no`` and ``counter``."""
        max_exprs = [F.max(name).alias(name) for name in ("total_records", "milestone")]
        return (
            self.read()
            .groupBy("run_no", "counter")
            .agg(F.sum("records").alias("records"), *max_exprs)
        )

    def _append(
        self, counts: Mapping[str, int], token: str | None, run_no: int
    ) -> None:
        previous_totals = self._table.notes().get("totals", {})
        totals = previous_totals | {
            name: previous_totals.get(name, 0) + count for name, count in counts.items()
        }
        milestone_counters = [
            name
            for name in counts
            if previous_totals.get(name, 0) < self._milestone <= totals[name]
        ]
        counter_columns = {
            "counter": pa.array(counts, pa.string()),
            "records": pa.array(counts.values(), pa.int64()),
            "total_records": pa.array([totals[name] for name in counts], pa.int64()),
        }
        metadata_columns = {
            "run_no": lit(run_no),
            "batch": lit(token),
            "logged_at": current_timestamp(),
        }
        df = self._table.spark.createDataFrame(pa.table(counter_columns)).withColumns(
            metadata_columns
        )
        df = df.withColumn("milestone", col("counter").isin(milestone_counters))
        self._table.append(df.coalesce(1), token, {"run_no": run_no, "totals": totals})
        for name in milestone_counters:
            log.info(
                "reached %d %s records; now at %d", self._milestone, name, totals[name]
            )
