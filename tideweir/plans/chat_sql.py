"""DuckDB SQL equivalents of the queries in `tideweir.plans.chat`, where expressible in SQL."""

_FIVE_MINUTES_NS = 300 * 10**9
_BUCKET_NS = 7_791_291_230

_SENTIMENTS_CTE = """
    verdicts AS (
        SELECT seq, room, ts_ns, user_name, if(model_label = 'POSITIVE', score, 0 - score) AS sentiment
        FROM chat_scores WHERE topic = 'messages' AND isfinite(score)
    ),
    latest AS (
        SELECT room, ts_ns, user_name, max(seq) AS score_seq, arg_max(sentiment, seq) AS sentiment
        FROM verdicts GROUP BY room, ts_ns, user_name
    )
"""

CHAT_RUNNING_SENTIMENT = f"""
    WITH {_SENTIMENTS_CTE}
    SELECT seq, room, ts_ns, sentiment, avg(sentiment) OVER (PARTITION BY room ORDER BY ts_ns, seq) AS average_sentiment
    FROM verdicts
"""

CHAT_RUNNING_SENTIMENT_STREAM = f"""
    WITH {_SENTIMENTS_CTE}
    SELECT seq, room, sentiment, count(*) OVER so_far AS message_count, avg(sentiment) OVER so_far AS average_sentiment
    FROM verdicts WINDOW so_far AS (PARTITION BY room ORDER BY seq)
"""

CHAT_SENTIMENT_HISTORY = f"""
    WITH recent AS (
        SELECT * FROM ({CHAT_RUNNING_SENTIMENT})
        QUALIFY ts_ns >= max(ts_ns) OVER (PARTITION BY room) - {_FIVE_MINUTES_NS}
    )
    SELECT room, ts_ns // {_BUCKET_NS} * {_BUCKET_NS} AS bucket_start_ns, count(*) AS messages,
           avg(average_sentiment) AS average_sentiment
    FROM recent GROUP BY ALL
"""

CHAT_MESSAGE_HISTORY = f"""
    WITH {_SENTIMENTS_CTE},
    merged AS (
        SELECT room, ts_ns, user_name, min(seq) AS first_seq, last(chat_message ORDER BY seq) AS chat_message,
               first(profile_pic ORDER BY seq) AS profile_pic, first(profile_color ORDER BY seq) AS profile_color
        FROM chat_events WHERE topic = 'messages' GROUP BY room, ts_ns, user_name
    )
    SELECT merged.room, row_number() OVER (PARTITION BY merged.room ORDER BY merged.ts_ns, first_seq) AS position,
           merged.ts_ns, merged.user_name, chat_message, profile_pic, profile_color, coalesce(sentiment, 0) AS sentiment
    FROM merged LEFT JOIN latest
      ON merged.room = latest.room AND merged.ts_ns = latest.ts_ns
     AND merged.user_name IS NOT DISTINCT FROM latest.user_name
"""

CHAT_TRANSCRIPT = """
    SELECT seq, room, ts_ns, user_name, chat_message FROM chat_events
    WHERE topic IN ('messages', 'external') ORDER BY room, ts_ns, seq
"""

CHAT_RECENT_MESSAGES = f"""
    SELECT seq, room, ts_ns, user_name, chat_message FROM chat_events
    QUALIFY ts_ns >= max(ts_ns) OVER (PARTITION BY room) - {_FIVE_MINUTES_NS}
        AND topic = 'messages' AND user_role = 'Customer'
"""

CHAT_ATTACH_SENTIMENT_STREAM = f"""
    WITH {_SENTIMENTS_CTE}
    SELECT seq, room, ts_ns, user_name, chat_message, score_seq, sentiment
    FROM chat_events LEFT JOIN latest USING (room, ts_ns, user_name) WHERE topic IN ('messages', 'external')
"""

CHAT_FAN_OUT = """
    SELECT seq, if(topic = 'drafts', 'drafts', 'messages') AS output, room AS stream_id,
           [topic || '/' || room] AS parents, ts_ns, user_name, chat_message
    FROM chat_events WHERE topic IN ('drafts', 'messages', 'external')
"""

CHAT_ROOM_FEED = """
    SELECT 'chat' AS source, * FROM chat_events
    UNION ALL BY NAME
    SELECT 'scores' AS source, * REPLACE (topic || '_sentiment' AS topic) FROM chat_scores
"""

CHAT_FRAMES_PACK = """
    SELECT topic, room, ts_ns // 200000000 * 200000000 AS frame_start_ns, list(ts_ns ORDER BY ts_ns, seq) AS timestamps,
           list(user_name ORDER BY ts_ns, seq) AS user_names, list(chat_message ORDER BY ts_ns, seq) AS chat_messages
    FROM chat_events GROUP BY ALL
"""

CHAT_FRAMES_PACK_STREAM = CHAT_FRAMES_PACK
