"""DuckDB equivalents of the `tideweir.plans.tracks` queries that can be expressed in SQL."""

TRACK_COUNT_FRAMES_STREAM = """
    WITH numbered AS (
        SELECT track_id, point_id, (row_number() OVER (PARTITION BY track_id ORDER BY point_id) - 1) // 5 AS frame_no
        FROM track_points WHERE track_id IS NOT NULL
    )
    SELECT 'device_' || track_id AS stream_id, frame_no, list(point_id ORDER BY point_id) AS point_ids
    FROM numbered GROUP BY track_id, frame_no HAVING count(*) = 5
"""
