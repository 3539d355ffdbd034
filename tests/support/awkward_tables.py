"""Small test tables dense in ties, boundary values, skewed keys and malformed data.

All names, chat messages, emails and corrupted text are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
# Shortly before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10, 2, 28, tzinfo=UTC)
START_NS = int(START.timestamp()) * 10**9
MS, HOUR = 10**6, 3_600 * 10**9

WORD_LIST = [
    *[b"# header, skipped"] * 9,
    b"mud wump, mud, \xe9t\xe9, , d.rat,  $nork \r",
    b"",
    b"yuk+, wump, ++, Mud, a_b, *** face, \\E, stra\xdfe,no-space",
]
CHAT_TEXTS = [
    None,
    "",
    " ",
    "great, thanks",
    "awful and broken",
    "MUD, mudding",
    "Mud Wump and mud face",
    "ÉTÉ ete étés",
    "d.rat dxrat a$nork $nork",
    "yuk+ yuk+s c++x",
    "_mud mud_ 好mud 𝐀mud 🙂mud mud²",
    "a_b\tA_B\nSTRAẞE x\\E straße,no-space",
]
INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    "{'a': 1}",
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{}',
    '{"a": 1}]',
]


def write_edge_case_tables(folder):
    builders = [
        machine_readings,
        track_points,
        sensor_samples,
        camera_counts,
        chat_events,
        chat_scores,
        word_list,
        emails,
        books,
        retail_lines,
        landing_lines,
        topic_messages,
        documents,
        benchmark,
        vector_queries,
        embeddings,
    ]
    type_overrides = dict.fromkeys(
        ["spam_label", "delivery", "pub_year", "partition_no", "label"], pa.int32()
    )
    type_overrides["embedding"] = pa.list_(pa.float32())
    for builder in builders:
        rows = list(builder(random.Random(1)))
        random.Random(2).shuffle(rows)
        table = pa.Table.from_pylist(rows)
        schema = pa.schema(
            [
                field.with_type(type_overrides.get(field.name, field.type))
                for field in table.schema
            ]
        )
        pq.write_table(table.cast(schema), folder / f"{builder.__name__}.parquet")
    return folder


def _generate_ids(pick, count):
    """Generate increasing, non-contiguous IDs that exceed double precision."""
    return list(
        accumulate((pick.choice([1, 1, 2, 10**6]) for _ in range(count)), initial=2**55)
    )[1:]


def _key(pick, *extra_keys):
    return pick.choice(["hot", "hot", "hot", "Hot", "cold", *extra_keys])


def machine_readings(pick):
    invalid_timestamps = [
        None,
        "",
        "2024-02-30T00:00:00.0",
        "2024-03-10T24:00:00.0",
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00.1\n",
    ]
    pre_epoch = "1969-12-31T23:58:59.9995"
    base_time = START
    for seq in _generate_ids(pick, 400):
        base_time += timedelta(seconds=pick.choice([0, 0, 10, 20]))
        event_time = base_time - timedelta(
            seconds=pick.choice([0] * 6 + [30, 60, 90_000]),
            microseconds=pick.choice([0, 0, 1, 1_000]),
        )
        text = f"{event_time:%Y-%m-%dT%H:%M:%S.%f}"[: pick.choice([21, 23, 26])]
        yield {
            "seq": seq,
            "machine_id": _key(pick, None),
            "barcode": pick.choice(["007", "007", None]),
            "provider": pick.choice(["", "", None]),
            **{
                field: pick.choice([None, pick.randint(-5, 99)])
                for field in ("temperature", "machine_load", "power", "vibration")
            },
            "time_recorded": (
                text
                if pick.random() < 0.92
                else pick.choice([*invalid_timestamps, pre_epoch, pre_epoch])
            ),
        }


def track_points(pick):
    valid_coords = [
        (0.0, 0.0),
        (0.0, 1.0),
        (10.0, 179.9),
        (10.0, -179.9),
        (10.0, 180.0),
        (10.0, -180.0),
        (90.0, 5.0),
        (90.0, 50.0),
    ]
    invalid_coords = [(None, 1.0), (1.0, NAN), (90.5, 0.0), (0.0, -181.0), (INF, 0.0)]
    timestamps = [
        "3/10/2024 2:30",
        "3/10/2024 2:30",
        "03/09/2024 23:59",
        "12/1/2023 0:00",
        "2/29/2024 10:05",
    ]
    for point_id in _generate_ids(pick, 160):
        latitude, longitude = pick.choice(
            [
                *valid_coords,
                *valid_coords,
                *invalid_coords,
                *[(pick.uniform(1, 60), pick.uniform(-70, 70))] * 9,
            ]
        )
        yield {
            "point_id": point_id,
            "latitude": latitude,
            "longitude": longitude,
            "track_id": pick.choice([7, 7, 7, 7, -1, 2**40, None, point_id]),
            "time_text": pick.choice(
                [
                    *timestamps * 4,
                    None,
                    "2/30/2024 1:00",
                    "3/9/2024 24:00",
                    "3/9/24 1:00",
                ]
            ),
        }


def sensor_samples(pick):
    for index, seq in enumerate(_generate_ids(pick, 400)):
        yield {
            "seq": seq,
            "stream_id": _key(pick),
            "sampled_at": START
            + timedelta(milliseconds=50 * (index // 4 - pick.choice([0, 0, 0, 9]))),
            "pressure": pick.choice(
                [0.0, -0.5, None, NAN, INF, *[pick.uniform(0, 9)] * 9]
            ),
            "cpu_load": pick.choice(
                [
                    50.0,
                    49.9,
                    50.1,
                    100.0,
                    None,
                    NAN,
                    INF,
                    1e22,
                    pick.uniform(0, 100),
                    pick.uniform(50, 100),
                ]
            ),
        }


def camera_counts(pick):
    hours = 0
    for seq in _generate_ids(pick, 400):
        hours += pick.choice([0] * 12 + [1] * 10 + [6, 49])
        yield {
            "seq": seq,
            "stream_id": _key(pick),
            "ts_ns": (START_NS // HOUR + hours - pick.choice([0] * 5 + [3, 23, 24, 25]))
            * HOUR
            + pick.choice([0, 0, 0, 1, -1]),
            **{
                field: pick.choice(
                    [None, NAN, INF, -1.0, 0.0, *[pick.randint(0, 60) / 2] * 8]
                )
                for field in ("vehicles", "bus", "car", "truck", "motorcycle")
            },
        }


def chat_events(pick):
    base_time_ns = START_NS
    for seq in _generate_ids(pick, 600):
        base_time_ns += (
            pick.choice(
                [0] * 40
                + [100] * 30
                + [300] * 20
                + [1_000] * 6
                + [3_000] * 3
                + [150_000]
            )
            * MS
        )
        yield {
            "seq": seq,
            "topic": pick.choice(
                ["drafts"] * 9 + ["messages"] * 4 + ["external", "Drafts"]
            ),
            "room": pick.choice(["lobby"] * 5 + ["Lobby"]),
            "ts_ns": base_time_ns + pick.choice([0] * 8 + [1, -3_000 * MS]),
            "user_name": pick.choice(
                ["ann"] * 5 + ["Ann", "éRIC  van-der o'x", "", None]
            ),
            "user_role": pick.choice(["Customer", "Customer", "customer", None]),
            "profile_pic": pick.choice(["a.svg", "b.svg", None]),
            "profile_color": pick.choice(["#111", "#222", None]),
            "chat_message": pick.choice(CHAT_TEXTS + CHAT_TEXTS[:4] * 3),
        }


def chat_scores(pick):
    events = list(chat_events(random.Random(1)))
    sampled_events = sorted(pick.choices(events, k=500), key=lambda event: event["seq"])
    for seq, event in zip(_generate_ids(pick, 500), sampled_events, strict=True):
        yield {
            "seq": seq,
            "topic": event["topic"].replace("external", "messages"),
            "room": event["room"],
            "ts_ns": event["ts_ns"] + pick.choice([0] * 6 + [1, 3_000 * MS]),
            "user_name": event["user_name"],
            "model_label": pick.choice(
                ["POSITIVE"] * 3 + ["NEGATIVE", "NEGATIVE", "NEUTRAL", "positive", None]
            ),
            "score": pick.choice([None, NAN, INF, 0.0, 0.5, *[pick.random()] * 7]),
        }


def word_list(pick):
    return [
        {"line_no": line_no, "line_bytes": line}
        for line_no, line in zip(
            _generate_ids(pick, len(WORD_LIST)), WORD_LIST, strict=True
        )
    ]


def _generate_text(pick):
    words = [
        "star",
        "Fleet",
        "war",
        "detective",
        "murder",
        "time",
        "traveller",
        "café",
        "42",
        '"quoted",\n',
    ]
    return pick.choice(
        [
            None,
            "",
            "?!",
            "star fleet",
            *[" ".join(pick.choices(words, k=pick.randint(1, 6)))] * 6,
        ]
    )


def emails(pick):
    for email_id in _generate_ids(pick, 60):
        row = {
            "email_id": email_id,
            "received_at": START,
            "message": _generate_text(pick),
            "spam_label": pick.choice([0, 1, 2, None]),
        }
        yield from [row] * pick.choice([1, 1, 2])
    yield {"email_id": 1, "received_at": START, "message": "𝐀🙂", "spam_label": 0}


def books(pick):
    for seq in _generate_ids(pick, 120):
        yield {
            "seq": seq,
            "delivery": pick.choice([1, 1, 2, 3]),
            "title": pick.choice(
                [None, "", "Same", "same", *[f"Title {pick.randint(0, 15)}"] * 6]
            ),
            "description": _generate_text(pick),
            "author": pick.choice([None, "", "null", "Ann"]),
            "pub_year": pick.choice([None, 1999]),
        }


def documents(pick):
    return [
        {"doc_id": doc_id, "text": _generate_text(pick)}
        for doc_id in _generate_ids(pick, 80)
    ]


def benchmark(pick):
    return [
        {"item_id": item_id, "text": text}
        for item_id, text in enumerate([None, "!", "Fleet, STAR", "unheard of", "café"])
    ]


def vector_queries(pick, length=32):
    shared_vector = [pick.gauss(0, 1) for _ in range(length)]
    invalid = [
        None,
        [],
        [0.0] * length,
        shared_vector[1:],
        [None, *shared_vector[1:]],
        [NAN, *shared_vector[1:]],
    ]
    for query_id in _generate_ids(pick, 80):
        vector = [pick.gauss(0, 1) for _ in range(length)]
        yield {
            "query_id": query_id,
            "embedding": pick.choice(
                [vector, vector, shared_vector, pick.choice(invalid)]
            ),
        }


def embeddings(pick):
    for row in vector_queries(pick, length=64):
        yield {
            "vec_id": row["query_id"],
            "embedding": row["embedding"],
            "label": pick.choice([None, 1]),
        }


def retail_lines(pick):
    for line_id in _generate_ids(pick, 123):
        yield {
            "line_id": line_id,
            "invoice_no": pick.choice(["1", "C2", None]),
            "stock_code": pick.choice(
                [
                    "007",
                    "007",
                    "7",
                    "7 ",
                    " a",
                    "A",
                    "NaN",
                    'x",\\: NaN',
                    "a\r\nb",
                    "c\r",
                    "",
                    None,
                ]
            ),
            "quantity": pick.choice([1, -3, 12_000, None]),
            "price": pick.choice([0.1, 0.0, -2.5, 19.99, 1e-5, NAN, INF, None]),
            "invoice_date": pick.choice(
                ["3/10/2024 2:30", "12/31/2023 23:59", "2/30/2024 1:00", "", None]
            ),
        }


def landing_lines(pick):
    tick_lines = [
        *INVALID_JSON_OBJECTS,
        "{}",
        ' {"steamid": "7", "tick": 1, "X": 1, "x": "other", "yaw": 1e2, "has_helmet": true, "extra": {"tick": "x"}} ',
        '{"steamid": "7", "timestamp": "2024-03-10T02:30:00", "name": "é\\"\\n", "ping": null}',
        '{"steamid": "", "timestamp": "2024-03-10T02:30:00.123456", "tick": -2147483648}',
        '{"steamid": "8", "steamid": "9", "timestamp": null}',
        '{"steamid": 7}',
        '{"steamid": "7", "tick": 2147483648}',
        '{"steamid": "7", "tick": 1.0}',
        '{"steamid": "7", "tick": "1"}',
        '{"steamid": "7", "yaw": "NaN"}',
        '{"steamid": "7", "yaw": NaN}',
        '{"steamid": "7", "yaw": true}',
        '{"steamid": "7", "has_helmet": 1}',
        '{"steamid": "7", "inventory": ["knife"]}',
        '{"steamid": "7", "timestamp": "2024-02-30T00:00:00"}',
        '{"steamid": "7", "timestamp": "2024-03-10T02:30:00Z"}',
        '{"steamid": "7", "timestamp": 1710000000}',
        '[{"steamid": "7"}]',
        *[json.dumps({"steamid": _key(pick), "tick": tick}) for tick in range(130)],
    ]
    access_lines = [
        *INVALID_JSON_OBJECTS,
        '{"host": "Ä.example:80"}\r',
        '{"host": ""}',
        '{"host": 5}',
        '{"Host": "a", "inner": {"host": "b"}}',
        'tab\t"quote" \\ 🙂',
        *['{"host": "a.example"}'] * 30,
    ]
    header = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price"
    retail_csv = [
        header,
        "a,b,,4,e",
        '1,007,"7"" WIDE, RED",-2,3/10/2024 2:30,1.50',
        "1,1.5,,9223372036854775807,9223372036854775808",
        'C2, 7 ,A\\B 5" NAIL,,,',
        '-2,"3",,,1',
        ',,"",1,1/1/2024 0:00,-0.5',
        "x,x,x",
        header,
        "",
        '1,2,3,4,1/1/2024 0:00,"1,50"',
        "1,2,3,4,1/1/2024 0:00,1e3",
        "1,2,3,+4,1/1/2024 0:00,1",
        "1,2,3, 4,1/1/2024 0:00,1",
        "1,2,3,9223372036854775808,1/1/2024 0:00,1",
        "1,2,3,4,2/30/2024 0:00,1",
        "1,2,3,4,1/1/2024 0:00,1,",
        '1,2,"cut off',
    ]
    for feed, lines in {
        "ticks": tick_lines,
        "access": access_lines,
        "retail": retail_csv,
    }.items():
        for index, text in enumerate(lines):
            line_id = 1_000 * index + ord(feed[0])
            yield {
                "line_id": line_id,
                "feed": feed,
                "file_name": f"{feed}-{index % 2}",
                "line_text": text,
            }


def topic_messages(pick):
    def random_vector():
        return [round(pick.gauss(0, 1), 3) for _ in range(32)]

    shared = random_vector()
    invalid_vectors = [
        None,
        [0] * 32,
        shared[:31],
        [*shared[:31], None],
        [*shared[:31], "1"],
        [*shared[:31], True],
        "text",
    ]
    values_by_topic = {
        "access_log": [
            *[
                json.dumps(text)
                for text in [
                    *INVALID_JSON_OBJECTS,
                    ' {"host": "Ä:80"}\n',
                    '{"host": 5}',
                    '{"a": {"host": "b"}}',
                ]
            ],
            '{"host": "encoded once"}',
            json.dumps('{"host": "a"}') + " trailing",
        ],
        "machine_health": [
            "{}",
            '{"metadata": 5, "data": {"load": 1}}',
            '{"metadata": {"machineID": "a", "note": 1, "note": 2}, "data": [{"z": 1, "z": 2}, {"temperature": 5}]}',
            '{"metadata": {"machineID": "m", "barcode": 7, "provider": null},'
            ' "data": [{"load": 1}, {"power": 2}, {"load": null}]}',
            '{"data": [5, null, {"Load": 1}, {"vibration": 1.0}, {"temperature": "9"},'
            ' {"power": 3}, {"power": 9007199254740993}]}',
        ],
        "transactions": [
            "{}",
            '{"Invoice": {"0": "1", "1": NaN}, "StockCode": {"1": "NaN", "0": "a\\": NaN"},'
            ' "Quantity": {"1": -2, "0": 1.5, "7": 3}, "Price": {"0": 1, "1": 0.25, "7": NaN},'
            ' "InvoiceDate": {"0": "2024-03-10 02:30:00", "1": "soon"}, "Other": {"9": 1}}',
            '{"StockCode": {"3": "", "4": 7, "5": "NaN"}, "Quantity": {"3": 2, "5": "2"},'
            ' "Price": {"3": 1.5, "5": "1.5"}}',
            '{"StockCode": ["a"], "Quantity": [1]}',
            '{"StockCode": {"0": "a", "1": "b"}, "Quantity": {"0": 1, "1": 2, "0": 3}, "Price": {"0": 2, "1": 2}}',
        ],
        "chat_frames": [
            '{"timestamps": []}',
            '{"timestamps": 5}',
            '{"timestamps": [7], "tagValues": {"name": ["n"], "other": ["x"], "other": ["y"]}}',
            '{"topicId": 1, "timestamps": [1710000000000000001, 1710000000000000001]}',
            '{"topicId": "t", "streamId": "s", "timestamps": [1, null, "3"], "numericValues": {"sentiment": [1, "x"]},'
            ' "stringValues": {"chat-message": [null, 5, "c", "beyond"]}, "tagValues": {"name": ["n"], "role": "r"}}',
        ],
        "feed_posts": [
            *[
                '{"title": "100%s {x} $1", "TAG_MATCH": "it\'s", "id": "https://forum.example/q/1"}'
            ]
            * 2,
            '{"title": "t", "TAG_MATCH": "m", "id": 1}',
            '{"title": "t", "tag_match": "m", "id": "1"}',
        ],
        "device_events": [
            json.dumps(
                {
                    "timestamp": pick.choice(
                        [
                            *[START_NS + pick.randint(0, 4) * 5 * 10**9] * 9,
                            -1,
                            1.0,
                            "1",
                            2**63,
                        ]
                    ),
                    "id": pick.choice(["Lift", "Lift", "lift", 5]),
                    "value": pick.choice(
                        ["UP", "UP", "DOWN", "DOWN", "up", "UP ", "ON", None]
                    ),
                }
            )
            for _ in range(80)
        ],
        "book_vectors": [
            json.dumps(
                {
                    "doc_uuid": pick.choice(
                        [*[f"id-{pick.randint(0, 99)}"] * 20, 5, None]
                    ),
                    "doc_name": pick.choice(["name", 5]),
                    "doc_year": pick.choice([1999, "1999", 2**31]),
                    "embeddings": pick.choice(
                        [
                            random_vector(),
                            random_vector(),
                            shared,
                            pick.choice(invalid_vectors),
                        ]
                    ),
                }
            )
            for _ in range(160)
        ],
    }
    headers = [
        None,
        [],
        [
            {"key": "uuid", "value": b"first"},
            {"key": "uuid", "value": b"last"},
            {"key": "other", "value": None},
        ],
    ]
    for topic, texts in values_by_topic.items():
        payloads = [
            None,
            b'{"id": "\xff"}',
            *[text.encode() for text in [*INVALID_JSON_OBJECTS, *texts]],
        ]
        for index, payload in enumerate(payloads):
            row = {
                "msg_offset": 3 * (index // 2),
                "topic": topic,
                "partition_no": index % 2,
                "msg_key": pick.choice([None, b"a", b"a", "é".encode()]),
                "msg_value": payload,
                "broker_time": START + timedelta(seconds=pick.randint(0, 999)),
                "headers": pick.choice(headers),
            }
            yield from [row] * pick.choice([1, 1, 2, 3])
