"""DuckDB SQL equivalents of the queries in `tideweir.plans.machines`."""

_TIMED_READINGS_CTES = r"""
    parsed AS (
        SELECT *, date_trunc('millisecond', try_cast(time_recorded AS TIMESTAMP)) AS event_time
        FROM machine_readings
        WHERE regexp_full_match(time_recorded, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
    ),
    timed AS (
        SELECT *, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS time
        FROM parsed WHERE event_time IS NOT NULL
    ),
    identified AS (SELECT * FROM timed WHERE machine_id IS NOT NULL),
    measured AS (
        SELECT *, max(event_time) OVER (
            PARTITION BY machine_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock
        FROM identified WHERE temperature IS NOT NULL
    )
"""

MACHINE_DOWNSAMPLE_JOB = f"""
    WITH {_TIMED_READINGS_CTES}
    SELECT machine_id, time, avg(temperature) AS temperature
    FROM measured WHERE time <= (SELECT max(event_time) FROM identified)
    GROUP BY machine_id, time
"""

MACHINE_POLL_DOWNSAMPLE_JOB = f"""
    WITH {_TIMED_READINGS_CTES}
    SELECT machine_id, time, avg(temperature) AS temperature
    FROM measured GROUP BY machine_id, time
    QUALIFY time < max(time) OVER (PARTITION BY machine_id)
"""

MACHINE_DOWNSAMPLE_FIELDS = f"""
    WITH {_TIMED_READINGS_CTES}
    SELECT machine_id, time, count(*) AS readings, avg(temperature) AS temperature,
           avg(machine_load) AS machine_load, avg(power) AS power, avg(vibration) AS vibration
    FROM identified GROUP BY machine_id, time
"""

MACHINE_DOWNSAMPLE_LIVE_STREAM = (
    f"SELECT * FROM ({MACHINE_DOWNSAMPLE_FIELDS}) QUALIFY time < max(time) OVER ()"
)

MACHINE_DOWNSAMPLE_CURRENT_STREAM = f"""
    WITH {_TIMED_READINGS_CTES}
    SELECT machine_id, time, count(*) AS readings, avg(temperature) AS temperature
    FROM measured GROUP BY machine_id, time
"""

MACHINE_DOWNSAMPLE_STRICT_STREAM = f"""
    WITH {_TIMED_READINGS_CTES},
    newest AS (SELECT machine_id, max(event_time) AS final_clock FROM measured GROUP BY machine_id)
    SELECT machine_id, time, count(*) AS readings, avg(temperature) AS temperature
    FROM measured JOIN newest USING (machine_id)
    WHERE (clock IS NULL OR clock < time) AND final_clock >= time
    GROUP BY machine_id, time
"""

MACHINE_LATE_READINGS = f"""
    WITH {_TIMED_READINGS_CTES}
    SELECT seq, machine_id, event_time, time AS window_end, epoch_ms(clock) - epoch_ms(time) AS late_by_ms
    FROM measured WHERE clock >= time
"""

MACHINE_LATEST_READING_STREAM = f"""
    WITH {_TIMED_READINGS_CTES}
    SELECT machine_id, seq, event_time, temperature, machine_load, power, vibration
    FROM identified QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_time DESC, seq DESC) = 1
"""

MACHINE_RECENT_SCAN = f"""
    WITH {_TIMED_READINGS_CTES}
    SELECT seq, machine_id, temperature, machine_load, power, vibration, event_time, epoch_ms(event_time) AS event_ms
    FROM timed WHERE event_time >= (SELECT time_bucket(INTERVAL 5 MINUTE, max(event_time)) FROM timed)
"""

MACHINE_POINTS_STORE = f"""
    WITH {_TIMED_READINGS_CTES},
    merged AS (
        SELECT max(seq) AS last_seq, event_time, [machine_id, barcode, provider] AS tags,
               [arg_max(temperature, seq), arg_max(machine_load, seq), arg_max(power, seq), arg_max(vibration, seq)]
                   ::DOUBLE[] AS fields
        FROM timed WHERE coalesce(temperature, machine_load, power, vibration) IS NOT NULL
        GROUP BY event_time, machine_id, barcode, provider
    )
    SELECT last_seq AS seq, 'measurement1' AS measurement, event_time AS time,
           map_from_entries([
               entry FOR entry IN list_zip(['machine_id', 'barcode', 'provider'], tags) IF entry[2] IS NOT NULL
           ]) AS tags,
           map_from_entries([
               entry FOR entry IN list_zip(['temperature', 'machine_load', 'power', 'vibration'], fields)
               IF entry[2] IS NOT NULL
           ]) AS fields
    FROM merged
"""

MACHINE_ROLLUP_TIERS = f"""
    WITH {_TIMED_READINGS_CTES}
    SELECT tier, machine_id, date_trunc(tier, event_time) + ('1 ' || tier)::INTERVAL AS time,
           count(*) AS readings, avg(temperature) AS temperature
    FROM (SELECT machine_id, event_time, temperature, unnest(['minute', 'hour', 'day']) AS tier FROM measured)
    GROUP BY ALL
"""
