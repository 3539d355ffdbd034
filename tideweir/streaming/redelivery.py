"""Deduplicate an at-least-once topic so that each message is processed exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tideweir.operators.messages import MESSAGE_ID
from tideweir.streaming.runner import MicroBatch


def deduplicate_messages(batch: MicroBatch) -> DataFrame:
    """Deduplicate messages by id, both within the batch and against earlier batches.

    A streaming ``dropDuplicates`` must either keep every id in executor state indefinitely or miss old
    duplicates, so the ids are stored in a Parquet table in the checkpoint instead. A duplicate has the same
    broker time as its original, so a batch only reads that table back to the time of its own oldest message,
    which on a live topic is a batch or two.
    """
    seen_ids_table = batch.ledger("delivered")
    id_columns = [*MESSAGE_ID, unix_micros("broker_time").alias("broker_micros")]
    deduplicated = batch.keep(batch.rows.dropDuplicates(list(MESSAGE_ID)))
    min_micros, max_micros = (
        deduplicated.select(*id_columns)
        .agg(F.min("broker_micros"), F.max("broker_micros"))
        .first()
    )
    if min_micros is None:
        return deduplicated
    previous_max_micros = seen_ids_table.notes(before=batch.token).get(
        "newest", min_micros - 1
    )
    if previous_max_micros >= min_micros:
        seen_ids = seen_ids_table.read_latest(
            lambda metadata: metadata["newest"] >= min_micros, before=batch.token
        )
        deduplicated = deduplicated.join(
            seen_ids.where(col("broker_micros").between(min_micros, max_micros)),
            list(MESSAGE_ID),
            "left_anti",
        )
    seen_ids_table.append(
        deduplicated.select(*id_columns),
        batch.token,
        {"newest": max(max_micros, previous_max_micros)},
    )
    return deduplicated
