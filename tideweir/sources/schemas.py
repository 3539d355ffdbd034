"""Schemas for the jobs' input datasets.

``seq``, ``point_id`` and ``line_id`` define arrival order. ``ts_ns`` is in epoch nanoseconds.
"""

MACHINE_READINGS = """
    seq bigint, machine_id string, barcode string, provider string, temperature bigint,
    machine_load bigint, power bigint, vibration bigint, time_recorded string
"""
MACHINE_TAGS = ("machine_id", "barcode", "provider")
MACHINE_FIELDS = ("temperature", "machine_load", "power", "vibration")

TRACK_POINTS = "point_id bigint, latitude double, longitude double, track_id bigint, time_text string"

SENSOR_SAMPLES = "seq bigint, stream_id string, sampled_at timestamp, pressure double, cpu_load double"

CAMERA_COUNTS = """
    seq bigint, stream_id string, ts_ns bigint, vehicles double, bus double, car double, truck double,
    motorcycle double
"""

CHAT_EVENTS = """
    seq bigint, topic string, room string, ts_ns bigint, user_name string, user_role string,
    profile_pic string, profile_color string, chat_message string
"""

CHAT_SCORES = """
    seq bigint, topic string, room string, ts_ns bigint, user_name string, model_label string, score double
"""

WORD_LIST = "line_no bigint, line_bytes binary"
BANNED_TERMS = "position bigint, term string"

EMAILS = "email_id bigint, received_at timestamp, message string, spam_label int"

BOOKS = "seq bigint, delivery int, title string, description string, author string, pub_year int"

RETAIL_LINES = """
    line_id bigint, invoice_no string, stock_code string, quantity bigint, price double, invoice_date string
"""

LANDING_LINES = "line_id bigint, feed string, file_name string, line_text string"

TOPIC_MESSAGES = """
    msg_offset bigint, topic string, partition_no int, msg_key binary, msg_value binary,
    broker_time timestamp, headers array<struct<key: string, value: binary>>
"""

DOCUMENTS = "doc_id bigint, text string"

QUERY_TEXTS = "item_id bigint, text string"

EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"
VECTOR_QUERIES = "query_id bigint, embedding array<float>"

# The JSON keys of a game telemetry record and their column types.
TICK_COLUMN_TYPES = {
    "timestamp": "timestamp",
    "tick": "int",
    "inventory": "string",
    "accuracy_penalty": "float",
    "zoom_lvl": "string",
    "is_bomb_planted": "boolean",
    "ping": "int",
    "health": "int",
    "has_defuser": "boolean",
    "has_helmet": "boolean",
    "flash_duration": "int",
    "last_place_name": "string",
    "which_bomb_zone": "int",
    "armor_value": "int",
    "current_equip_value": "int",
    "team_name": "string",
    "team_clan_name": "string",
    "game_time": "float",
    "pitch": "float",
    "yaw": "float",
    "X": "float",
    "Y": "float",
    "Z": "float",
    "steamid": "string",
    "name": "string",
    "round": "int",
}
