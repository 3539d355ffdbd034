"""Send queued alerts from the executors and record their delivery status."""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from tideweir.sinks.tables import KeyedTable

Gateway = Callable[[str, str], None]
"""Sends one alert, given its id and JSON body, and raises if it is not accepted."""

DELIVERED, FAILED = "delivered", "failed"

_DELIVERY_SCHEMA = "alert_id string, status string, attempts int, error string"


@dataclass(frozen=True)
class Webhook:
    """A gateway that POSTs each alert body to a URL, using the alert ID as the idempotency key."""

    url: str
    timeout_seconds: float = 10.0

    def __call__(self, alert_id: str, body: str) -> None:
        headers = {"Content-Type": "application/json", "Idempotency-Key": alert_id}
        request = urllib.request.Request(
            self.url, body.encode(), headers, method="POST"
        )
        urllib.request.urlopen(request, timeout=self.timeout_seconds).close()


def deliver_alerts(
    outbox: DataFrame, path: str, gateway: Gateway, *, max_attempts: int = 3
) -> DataFrame:
    """Try once to send each undelivered alert (``alert_id``, ``body``) that has not reached ``max_attempts``.

    Returns the table at ``path``, with each alert's ``status``, ``attempts`` and last ``error``. A task
    that fails after sending is retried, so receivers should deduplicate by alert ID.
    """
    deliveries = KeyedTable(outbox.sparkSession, path, "alert_id", _DELIVERY_SCHEMA)
    arrow_schema = to_arrow_schema(deliveries.schema)

    def attempt_delivery(alert: dict) -> dict:
        result = {
            "alert_id": alert["alert_id"],
            "attempts": (alert["attempts"] or 0) + 1,
        }
        try:
            gateway(alert["alert_id"], alert["body"])
        except Exception as error:
            return {
                **result,
                "status": FAILED,
                "error": f"{type(error).__name__}: {error}",
            }
        return {**result, "status": DELIVERED}

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [attempt_delivery(alert) for alert in batch.to_pylist()], arrow_schema
            )

    is_pending = col("status").isNull() | (
        (col("status") == FAILED) & (col("attempts") < max_attempts)
    )
    pending = (
        outbox.select("alert_id", "body")
        .join(deliveries.read(), "alert_id", "left")
        .where(is_pending)
    )
    deliveries.upsert(
        pending.select("alert_id", "body", "attempts").mapInArrow(
            send_batches, deliveries.schema
        )
    )
    return deliveries.read()
