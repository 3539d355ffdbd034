"""DuckDB SQL equivalents of the queries in `tideweir.plans.cameras`."""

_VEHICLE_CLASSES = ("bus", "car", "truck", "motorcycle")
_COUNT_COLUMNS = ("vehicles", *_VEHICLE_CLASSES)
_DAY_NS = 86_400 * 10**9


def _format_per_column(
    template: str, columns: tuple[str, ...] = _COUNT_COLUMNS, separator: str = ", "
) -> str:
    return separator.join(template.format(column) for column in columns)


_FRAMES_CTE = f"""
    frames AS (
        SELECT seq, stream_id, ts_ns, {_format_per_column("if(isfinite({0}) AND {0} > 0, {0}, 0) AS {0}")} FROM camera_counts
    )
"""
_LAST_DAY_WINDOW = f"(PARTITION BY stream_id ORDER BY ts_ns RANGE BETWEEN {_DAY_NS} PRECEDING AND CURRENT ROW)"
_CLASS_MAX_EXPRS = _format_per_column("max({0}) AS {0}", _VEHICLE_CLASSES)
_TOTAL_EXPRS = f"""{_format_per_column("sum({0})", _VEHICLE_CLASSES, " + ")} AS total_vehicles, {_format_per_column("sum({0}) AS total_{0}", _VEHICLE_CLASSES)}"""

CAMERA_TRAILING_MAX = f"""
    WITH {_FRAMES_CTE}
    SELECT seq, stream_id, ts_ns, {_format_per_column("max({0}) OVER last_day AS max_{0}")}
    FROM frames WINDOW last_day AS {_LAST_DAY_WINDOW}
"""

CAMERA_MAX_CHANGES = f"""
    WITH {_FRAMES_CTE},
    maxima AS (SELECT DISTINCT stream_id, ts_ns, max(vehicles) OVER {_LAST_DAY_WINDOW} AS max_vehicles FROM frames)
    SELECT *, lag(max_vehicles, 1, 0) OVER (PARTITION BY stream_id ORDER BY ts_ns) AS previous_max
    FROM maxima QUALIFY max_vehicles != previous_max
"""

CAMERA_HIGH_WATER_MARKS = f"""
    WITH {_FRAMES_CTE} SELECT stream_id, {_format_per_column("max({0}) AS max_{0}")} FROM frames GROUP BY stream_id
"""

CAMERA_FLEET_DAILY_PEAKS = f"""
    WITH {_FRAMES_CTE},
    marks AS (SELECT make_timestamp(ts_ns // 1000)::DATE AS day, stream_id, {_CLASS_MAX_EXPRS} FROM frames GROUP BY ALL)
    SELECT day, count(*) AS cameras, {_TOTAL_EXPRS} FROM marks GROUP BY day
"""

CAMERA_FLEET_TOTALS_STREAM = f"""
    WITH {_FRAMES_CTE}, marks AS (SELECT {_CLASS_MAX_EXPRS} FROM frames GROUP BY stream_id)
    SELECT 'aggregated_data' AS stream_id, count(*) AS cameras, {_TOTAL_EXPRS} FROM marks
"""

CAMERA_FLEET_TOTALS_RUNNING = f"""
    WITH {_FRAMES_CTE},
    marks AS (
        SELECT seq AS valid_from, coalesce(lead(seq) OVER camera - 1, max(seq) OVER ()) AS valid_to,
               {_format_per_column("max({0}) OVER camera AS {0}", _VEHICLE_CLASSES)}
        FROM frames WINDOW camera AS (PARTITION BY stream_id ORDER BY seq)
    )
    SELECT seq, {_TOTAL_EXPRS}
    FROM (SELECT seq FROM frames) JOIN marks ON seq BETWEEN valid_from AND valid_to GROUP BY seq
"""

TRAFFIC_CAMERA_JOB = f"""
    WITH {_FRAMES_CTE},
    clocked AS (SELECT *, max(ts_ns) OVER (PARTITION BY stream_id ORDER BY seq) AS clock FROM frames),
    maxima AS (
        SELECT frame.seq, frame.stream_id, frame.ts_ns, max(seen.vehicles) AS max_vehicles
        FROM clocked AS frame JOIN frames AS seen
          ON seen.stream_id = frame.stream_id AND seen.seq <= frame.seq AND seen.ts_ns >= frame.clock - {_DAY_NS}
        GROUP BY ALL
    )
    SELECT * FROM maxima QUALIFY max_vehicles != lag(max_vehicles, 1, 0) OVER (PARTITION BY stream_id ORDER BY seq)
"""

USER_KEYED_FUNCTION_STREAM = """
    WITH sightings AS (
        SELECT seq, stream_id, vehicles, row_number() OVER (PARTITION BY stream_id ORDER BY seq) AS rows_seen
        FROM camera_counts
        QUALIFY isfinite(vehicles) AND seq = min(seq) OVER (PARTITION BY stream_id, vehicles)
    )
    SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY seq) AS distinct_values FROM sightings
"""

USER_KEYED_FUNCTION_TABLE = USER_KEYED_FUNCTION_STREAM

CAMERA_STATE_EXPORT_JOB = f"""
    WITH {_FRAMES_CTE},
    counts AS (
        SELECT DISTINCT stream_id, count_name, ts_ns, value, max(ts_ns) OVER (PARTITION BY stream_id) AS clock
        FROM frames UNPIVOT (value FOR count_name IN ({_format_per_column("{0}")}))
    ),
    recent AS (SELECT * FROM counts WHERE value > 0 AND ts_ns >= clock - {_DAY_NS}),
    held AS (
        SELECT * FROM recent a WHERE NOT EXISTS (
            SELECT * FROM recent b
            WHERE b.stream_id = a.stream_id AND b.count_name = a.count_name AND b.ts_ns >= a.ts_ns
              AND b.value >= a.value AND (b.ts_ns, b.value) != (a.ts_ns, a.value)
        )
    ),
    scalars AS (
        SELECT stream_id, arg_max(max_vehicles, seq) AS last_max, count(*) AS changes
        FROM ({TRAFFIC_CAMERA_JOB}) GROUP BY stream_id
    )
    SELECT stream_id, count_name, coalesce(ts_ns, clock) AS ts_ns, coalesce(value, 0) AS value,
           coalesce(last_max, 0) AS last_max, coalesce(changes, 0) AS changes
    FROM (SELECT DISTINCT stream_id, count_name, clock FROM counts)
    LEFT JOIN held USING (stream_id, count_name, clock) LEFT JOIN scalars USING (stream_id)
"""
