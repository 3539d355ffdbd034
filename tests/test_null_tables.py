"""Tests that every query runs when all nullable columns are null, which leaves most operators with empty input."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.tables import get_physical_plan
from tideweir.plans.cameras import camera_state_export_job
from tideweir.plans.catalog import all_queries

NON_NULLABLE_COLUMNS = {
    *(
        "seq",
        "point_id",
        "line_id",
        "line_no",
        "email_id",
        "doc_id",
        "item_id",
        "msg_offset",
        "partition_no",
    ),
    *(
        "stream_id",
        "room",
        "topic",
        "feed",
        "file_name",
        "delivery",
        "line_text",
        "line_bytes",
    ),
    *("sampled_at", "ts_ns", "received_at", "query_id", "vec_id", "broker_time"),
}


@pytest.fixture(scope="module")
def hollow_tables(awkward, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hollow")
    for file in Path(awkward.folder).glob("*.parquet"):
        table = pq.read_table(file)[:2]
        columns = [
            (
                table[field.name]
                if field.name in NON_NULLABLE_COLUMNS
                else pa.nulls(2, field.type)
            )
            for field in table.schema
        ]
        pq.write_table(pa.table(columns, schema=table.schema), data_dir / file.name)
    return str(data_dir)


@pytest.mark.slow
@pytest.mark.parametrize("query", list(all_queries().values()))
def test_query_handles_nulls_without_cross_joins_or_row_udfs(
    spark, hollow_tables, query
):
    result = query(spark, hollow_tables)
    plan = get_physical_plan(result)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert len(result.collect()) <= (10 if query is camera_state_export_job else 6)
