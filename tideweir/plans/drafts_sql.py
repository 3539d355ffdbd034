"""DuckDB SQL equivalents of the queries in `tideweir.plans.drafts`."""

_DEBOUNCE_NS = 300 * 10**6
_TIMEOUT_NS = 3 * 10**9
_SECOND_NS = 10**9
_AUTHOR_WINDOW = "author AS (PARTITION BY room, user_name ORDER BY ts_ns, seq)"

DRAFT_DEBOUNCE = f"""
    WITH survivors AS (
        SELECT * FROM chat_events WHERE topic = 'drafts' AND user_name IS NOT NULL
        WINDOW {_AUTHOR_WINDOW} QUALIFY coalesce(lead(ts_ns) OVER author - ts_ns > {_DEBOUNCE_NS}, true)
    ),
    stretches AS (
        SELECT *, count(*) FILTER (topic = 'messages') OVER author AS sends
        FROM (SELECT * FROM survivors UNION ALL SELECT * FROM chat_events WHERE topic = 'messages')
        WINDOW {_AUTHOR_WINDOW}
    )
    SELECT seq, room, user_name, ts_ns, chat_message FROM stretches
    WINDOW same_text AS (PARTITION BY room, user_name, sends, chat_message ORDER BY ts_ns, seq)
    QUALIFY topic = 'drafts' AND (chat_message IS NULL OR lag(topic, 1, '') OVER same_text != 'messages')
"""

DRAFT_DEBOUNCE_STREAM = f"""
    WITH edits AS (
        SELECT *, coalesce(ts_ns - lag(ts_ns) OVER author > {_DEBOUNCE_NS}, true) AS opens
        FROM chat_events WHERE topic = 'drafts' AND user_name IS NOT NULL WINDOW {_AUTHOR_WINDOW}
    ),
    bursts AS (SELECT *, count(*) FILTER (opens) OVER author AS burst_no FROM edits WINDOW {_AUTHOR_WINDOW})
    SELECT last(seq ORDER BY ts_ns, seq) AS seq, room, user_name, max(ts_ns) AS ts_ns,
           last(chat_message ORDER BY ts_ns, seq) AS chat_message, min(ts_ns) AS first_ts_ns, count(*) AS edits
    FROM bursts GROUP BY room, user_name, burst_no
"""

DRAFT_GROUPS = f"""
    WITH marked AS (
        SELECT *,
               topic = 'drafts' AND (lag(topic, 1, 'messages') OVER author = 'messages' OR chat_message = '') AS starts
        FROM chat_events WHERE topic IN ('drafts', 'messages') AND user_name IS NOT NULL WINDOW {_AUTHOR_WINDOW}
    )
    SELECT seq, room, user_name, topic, if(topic = 'drafts', count(*) FILTER (starts) OVER author, NULL) AS draft_no
    FROM marked WINDOW {_AUTHOR_WINDOW}
"""

TYPING_SESSIONS = f"""
    WITH activity AS (
        SELECT *, coalesce(lag(topic) OVER author = 'drafts' AND ts_ns - lag(ts_ns) OVER author <= {_TIMEOUT_NS}, false)
                      AS in_session
        FROM chat_events WHERE topic IN ('drafts', 'messages', 'external') AND user_name IS NOT NULL
        WINDOW {_AUTHOR_WINDOW}
    ),
    members AS (
        SELECT *, count(*) FILTER (NOT in_session) OVER author AS session_no
        FROM activity WHERE topic = 'drafts' OR in_session WINDOW {_AUTHOR_WINDOW}
    )
    SELECT first(seq ORDER BY ts_ns, seq) AS first_seq, room, user_name, min(ts_ns) AS start_ns,
           max(ts_ns) + if(bool_and(topic = 'drafts'), {_TIMEOUT_NS}, 0) AS end_ns,
           count(*) FILTER (topic = 'drafts') AS drafts,
           if(bool_and(topic = 'drafts'), 'timeout', 'message') AS ended_by
    FROM members GROUP BY room, user_name, session_no
"""

TYPING_SESSIONS_STREAM = TYPING_SESSIONS

TYPING_SESSIONS_LATE_STREAM = f"""
    WITH judged AS (
        SELECT *, max(ts_ns) OVER (PARTITION BY room ORDER BY seq) - ts_ns AS lag_ns
        FROM chat_events WHERE topic IN ('drafts', 'messages', 'external') AND user_name IS NOT NULL
    ),
    timely AS (SELECT * FROM judged WHERE lag_ns <= {_SECOND_NS})
    SELECT first_seq AS seq, 'session' AS kind, room, user_name, start_ns AS ts_ns, end_ns, drafts, ended_by,
           NULL::BIGINT AS lag_ns
    FROM ({TYPING_SESSIONS.replace("chat_events", "timely")})
    UNION ALL
    SELECT seq, 'late', room, user_name, ts_ns, NULL, NULL, NULL, lag_ns FROM judged WHERE lag_ns > {_SECOND_NS}
"""

_TYPISTS_CTES = f"""
    sessions AS ({TYPING_SESSIONS}),
    moods AS (
        SELECT first_seq, room, user_name, seq, ts_ns, if(model_label = 'POSITIVE', score, -score) AS mood
        FROM chat_scores JOIN sessions USING (room, user_name)
        WHERE topic = 'drafts' AND isfinite(score) AND score != 0 AND ts_ns >= start_ns AND ts_ns < end_ns
    ),
    seconds AS (
        SELECT *, (start_ns + {_SECOND_NS - 1}) // {_SECOND_NS} * {_SECOND_NS} AS first_second_ns,
               unnest(range(first_second_ns, end_ns, {_SECOND_NS})) AS at_ns
        FROM sessions
    ),
    typists AS (
        SELECT seconds.room, seconds.user_name, seconds.first_seq, start_ns, make_timestamp(at_ns // 1000) AS at_time,
               last(mood ORDER BY ts_ns, seq) AS mood
        FROM seconds LEFT JOIN moods ON seconds.first_seq = moods.first_seq AND ts_ns <= at_ns GROUP BY ALL
    )
"""

TYPING_SESSION_MOOD = f"""
    WITH {_TYPISTS_CTES}
    SELECT first_seq, room, user_name, start_ns, end_ns, count(mood) AS moods,
           last(mood ORDER BY ts_ns, seq) AS sentiment
    FROM sessions LEFT JOIN moods USING (first_seq, room, user_name) GROUP BY ALL
"""

TYPING_MOOD_SETS = f"""
    WITH {_TYPISTS_CTES}
    SELECT room, user_name, max(mood) > 0 AS ever_happy, min(mood) < 0 AS ever_unhappy FROM moods GROUP BY ALL
"""

TYPING_MOOD_BANDS = f"""
    WITH {_TYPISTS_CTES}
    SELECT room, at_time,
           CASE WHEN mood > 0.5 THEN 'positive' WHEN mood < -0.5 THEN 'negative' ELSE 'neutral' END AS band,
           count(*) AS users, list(user_name ORDER BY user_name) AS user_names
    FROM typists WHERE abs(mood) != 0.5 GROUP BY ALL
"""

TYPING_MOOD_MEAN = f"""
    WITH {_TYPISTS_CTES}
    SELECT room, at_time, count(*) AS users, avg(coalesce(mood, 0)) AS mean_sentiment FROM typists GROUP BY ALL
"""

TYPING_MOOD_LIVE_JOB = f"""
    WITH {_TYPISTS_CTES}
    SELECT room, at_time, count(*) AS users, count(*) FILTER (mood > 0.5) AS positive,
           count(*) FILTER (abs(mood) < 0.5) AS neutral, count(*) FILTER (mood < -0.5) AS negative,
           avg(coalesce(mood, 0)) AS mean_sentiment
    FROM typists GROUP BY ALL
"""

TYPING_BANNER = f"""
    WITH {_TYPISTS_CTES},
    named AS (
        SELECT *, [upper(word[:1]) || lower(word[2:]) FOR word IN string_split(user_name, ' ')] AS words,
               array_to_string(words, ' ') AS shown
        FROM typists
    )
    SELECT room, at_time, count(*) AS users,
           CASE count(*)
               WHEN 1 THEN '<b>' || min(shown) || '</b> is typing...'
               WHEN 2 THEN '<b>' || string_agg(shown, ' and ' ORDER BY start_ns, first_seq) || '</b> are typing...'
               ELSE '<b>' || count(*) || '</b> users are typing...'
           END AS banner
    FROM named GROUP BY room, at_time
"""
