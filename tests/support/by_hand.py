"""Simple, unoptimized Python reference implementations of the library's parsers and formulas."""

import json
import math
import re
import zlib
from datetime import datetime
from functools import cache

import numpy as np


def parse_json_value(text, allow_nan=False):
    """Parse a string or UTF-8 bytes as a single JSON value, returning ``None`` for invalid input."""

    def parse_constant(name):
        if not (allow_nan and name == "NaN"):
            raise ValueError(name)

    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text,
            parse_constant=parse_constant,
        )
    except (ValueError, TypeError):
        return None


def parse_json_object(text, allow_nan=False):
    return typed_or_none(parse_json_value(text, allow_nan), dict)


def typed_or_none(value, *allowed_types):
    return value if type(value) in allowed_types else None


def int_or_none(value, bits=64):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def number(value):
    return float(value) if type(value) in (int, float) else None


def is_finite(value):
    return value is not None and math.isfinite(value)


def parse_time(text, time_format):
    try:
        return datetime.strptime(text, time_format)
    except (ValueError, TypeError):
        return None


def messages(tables, topic):
    """Return a topic's deduplicated archived messages, adding ``position`` and the decoded ``key``."""
    deduplicated = {
        (row["partition_no"], row["msg_offset"]): row
        for row in tables.rows("topic_messages")
        if row["topic"] == topic
    }
    return [
        {
            **row,
            "position": {"partition_no": partition, "msg_offset": offset},
            "key": None if row["msg_key"] is None else row["msg_key"].decode(),
        }
        for (partition, offset), row in sorted(deduplicated.items())
    ]


def load_banned_terms(tables):
    lines = sorted(tables.rows("word_list"), key=lambda row: row["line_no"])[9:]
    raw_terms = [term for line in lines for term in line["line_bytes"].split(b", ")]
    return [term.strip().decode("latin-1") for term in raw_terms if term.strip()]


def make_censor(terms):
    patterns = [
        (re.compile(rf"\b{re.escape(term)}\b", re.IGNORECASE), "*" * len(term))
        for term in terms
    ]

    @cache
    def censor(text):
        for pattern, mask in patterns if text else ():
            text = pattern.sub(mask, text)
        return text

    return censor


def compute_term_usage(terms, chat_rows):
    """Yield match counts for each term, masking the terms sequentially in every message."""
    texts = [
        (row["chat_message"], row["room"]) for row in chat_rows if row["chat_message"]
    ]
    for position, term in enumerate(terms):
        pattern = re.compile(rf"\b{re.escape(term)}\b", re.IGNORECASE)
        masked = [(*pattern.subn("*" * len(term), text), room) for text, room in texts]
        texts, hits = [(text, room) for text, _, room in masked], [
            hit for hit in masked if hit[1]
        ]
        counts = {
            "matches": sum(hit[1] for hit in hits),
            "texts": len(hits),
            "rooms": len({hit[2] for hit in hits}),
        }
        yield {"position": position, "term": term, **counts}


def hash_vectorize(text, dimension=384):
    """Return the hashed term-frequency vector of ``text``, or ``None`` if it has no words."""
    buckets = [
        zlib.crc32(word.encode()) % dimension
        for word in re.findall(r"[^\W_]+", (text or "").lower())
    ]
    return np.bincount(buckets, minlength=dimension).astype(float) if buckets else None


def top_k_matches(query, vectors_by_id, k=10):
    """Return ``(rank, id, cosine similarity)`` for the ``k`` vectors most similar to ``query``."""
    matrix = np.array(list(vectors_by_id.values()), dtype=float)
    scores = matrix @ query / (np.linalg.norm(matrix, axis=1) * np.linalg.norm(query))
    ranked = sorted(
        zip(vectors_by_id, scores.tolist(), strict=True),
        key=lambda hit: (-round(hit[1], 9), hit[0]),
    )
    return [(rank, *hit) for rank, hit in enumerate(ranked[:k], start=1)]


_AXES_KM = 6378.137 * np.array([1, 1, 1 - 1 / 298.257223563])


def geodesic_km(starts, ends):
    """Compute WGS-84 distances between (latitude, longitude) pairs without a series expansion.

    Uses the shooting method: integrate the geodesic equation over unit time and refine the initial
    velocity with Newton's method until the path ends at the target. The speed then equals the path length.
    """

    def to_ecef(coords_deg):
        latitude, longitude = np.radians(
            np.array(coords_deg, dtype=float).reshape(-1, 2)
        ).T
        east = np.stack([-np.sin(longitude), np.cos(longitude), 0 * longitude], axis=-1)
        up = np.stack(
            [
                np.cos(latitude) * np.cos(longitude),
                np.cos(latitude) * np.sin(longitude),
                np.sin(latitude),
            ],
            axis=-1,
        )
        return (
            up * _AXES_KM**2 / np.linalg.norm(up * _AXES_KM, axis=-1, keepdims=True),
            up,
            east,
        )

    def compute_derivatives(state):
        position, velocity = state
        normal = position / _AXES_KM**2
        accel_scale = ((velocity / _AXES_KM) ** 2).sum(-1, keepdims=True) / (
            normal**2
        ).sum(-1, keepdims=True)
        return np.array([velocity, -accel_scale * normal])

    (origin, up, east), (target, target_up, _) = to_ecef(starts), to_ecef(ends)
    tangent_basis = np.stack([east, np.cross(up, east)], axis=1)
    heading = np.einsum("nij,nj->ni", tangent_basis, target_up)
    sine = np.linalg.norm(heading, axis=-1, keepdims=True)
    v0 = (
        heading
        / np.maximum(sine, 1e-300)
        * np.arctan2(sine, (up * target_up).sum(-1, keepdims=True))
        * 6371
    )

    for mask, steps in (
        (np.linalg.norm(v0, axis=-1) < 100, 2),
        (np.linalg.norm(v0, axis=-1) >= 100, 600),
    ):
        for _ in range(5):
            trial_velocities = (
                v0[mask] + np.array([[0, 0], [0.01, 0], [0, 0.01]])[:, None]
            )
            velocity = np.einsum("tni,nij->tnj", trial_velocities, tangent_basis[mask])
            state = np.array([np.broadcast_to(origin[mask], velocity.shape), velocity])
            for _ in range(steps):
                k1 = compute_derivatives(state)
                k2 = compute_derivatives(state + k1 / (2 * steps))
                k3 = compute_derivatives(state + k2 / (2 * steps))
                state = state + (
                    k1 + 2 * k2 + 2 * k3 + compute_derivatives(state + k3 / steps)
                ) / (6 * steps)
            endpoint, *perturbed_endpoints = state[0]
            jacobian = np.stack(
                [(perturbed - endpoint) / 0.01 for perturbed in perturbed_endpoints],
                axis=-1,
            )
            v0[mask] += np.einsum(
                "nij,nj->ni", np.linalg.pinv(jacobian), target[mask] - endpoint
            )
    return np.linalg.norm(v0, axis=-1)
