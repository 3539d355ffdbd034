"""DuckDB equivalents of the `tideweir.plans.sensors` queries."""


def _build_episode_ctes(value_col: str, threshold: int, order: str) -> str:
    return f"""
        judged AS (
            SELECT *, {value_col} > {threshold} AS active,
                   lag({value_col} > {threshold}, 1, false) OVER (PARTITION BY stream_id ORDER BY {order}) AS was_active
            FROM sensor_samples WHERE isfinite({value_col})
        ),
        episodes AS (
            SELECT *, count(*) FILTER (active AND NOT was_active)
                          OVER (PARTITION BY stream_id ORDER BY {order}) AS episode_no
            FROM judged WHERE active OR was_active
        )
    """


SENSOR_STREAM_PREVIEW = """
    SELECT * FROM sensor_samples QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY sampled_at, seq) <= 5
"""

PRESSURE_STATE_EVENTS = f"""
    WITH {_build_episode_ctes("pressure", 0, "sampled_at, seq")}
    SELECT seq, stream_id, sampled_at AS event_time, 'PressureState' AS event_name,
           if(active, 'ON', 'OFF') AS event_value
    FROM episodes WHERE active != was_active
"""

PRESSURE_EPISODE_MEANS = f"""
    WITH {_build_episode_ctes("pressure", 0, "sampled_at, seq")}
    SELECT stream_id, episode_no, min(sampled_at) AS started_at, max(sampled_at) AS ended_at,
           count(*) - 1 AS readings, avg(pressure) FILTER (was_active) AS pressure_average
    FROM episodes GROUP BY stream_id, episode_no HAVING NOT bool_and(active)
"""

PRESSURE_EPISODE_JOB = f"""
    WITH {_build_episode_ctes("pressure", 0, "seq")}
    SELECT seq, stream_id, sampled_at AS event_time, 'PressureState' AS event_name,
           if(active, 'ON', 'OFF') AS event_value,
           if(active, NULL, avg(pressure) FILTER (was_active) OVER episode) AS pressure_average
    FROM episodes WINDOW episode AS (PARTITION BY stream_id, episode_no) QUALIFY active != was_active
"""

CPU_SPIKE_EPISODES = f"""
    WITH {_build_episode_ctes("cpu_load", 50, "sampled_at, seq")}
    SELECT max(seq) FILTER (NOT was_active) AS first_seq, stream_id, min(sampled_at) AS started_at,
           max(sampled_at) FILTER (NOT active) AS ended_at, count(*) FILTER (active) AS spikes,
           max(cpu_load) AS peak_load
    FROM episodes GROUP BY stream_id, episode_no
"""

CPU_SPIKE_FRAMES = """
    WITH framed AS (
        SELECT *, time_bucket(INTERVAL 100 MILLISECOND, sampled_at) AS frame_start
        FROM sensor_samples WHERE isfinite(cpu_load)
    )
    SELECT seq, stream_id, cpu_load, frame_start,
           first_value(cpu_load) OVER (PARTITION BY stream_id, frame_start ORDER BY sampled_at, seq) AS first_load
    FROM framed QUALIFY first_load > 50
"""
