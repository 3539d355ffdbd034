"""Test fill-in-the-middle against a per-document reference and check the round trip. All texts are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support.tables import column, get_physical_plan, select_columns, rows_of
from tideweir.llm.fill_in_middle import CHARACTERS, LINES, WORDS, FillInMiddle

TEXT_FRAGMENTS = [
    "<",
    ">",
    "P",
    "S",
    "M",
    "<S",
    "M>",
    "word",
    "Word",
    " ",
    "\n",
    "é",
    "ÿ",
    "🙂",
    "\x00",
    "\\0",
]


def reference_fill_in_middle(transform, doc_id, text):
    text, (prefix_sentinel, middle_sentinel, suffix_sentinel) = (
        text or "",
        transform.sentinels,
    )
    units = re.findall(transform.unit, text)
    digest = hashlib.sha256(
        f"{transform.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    row = {
        "n_units": len(units),
        "form": "plain",
        "prefix_chars": None,
        "middle_chars": None,
        "output": text,
    }
    if (
        not text
        or any(sentinel in text for sentinel in transform.sentinels)
        or hashes[2] % 100 >= transform.percent
    ):
        return row
    middle_start, middle_end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    form = "psm"
    context = prefix_sentinel + prefix + suffix_sentinel + suffix
    if hashes[3] % 100 < transform.suffix_first_percent:
        form = "spm"
        context = suffix_sentinel + suffix + prefix_sentinel + prefix
    lengths = {"prefix_chars": len(prefix), "middle_chars": len(middle)}
    return row | lengths | {"form": form, "output": context + middle_sentinel + middle}


@pytest.mark.parametrize(
    "transform",
    [
        FillInMiddle(WORDS),
        FillInMiddle(CHARACTERS, 100, 50, seed=7),
        FillInMiddle(LINES, sentinels=("⟦a", "⟦b", "⟦c")),
    ],
    ids=["words", "characters", "lines"],
)
def test_matches_reference_and_round_trips(spark, transform):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a <M> b",
        *[
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(1_500)
        ],
    ]
    docs = documents(spark, texts).withColumns(
        {"form": lit(1), "restored": lit(2), "units": lit("mine")}
    )
    result = transform.restore(transform.apply(docs).drop("text"))
    assert "Exchange" not in get_physical_plan(result)
    rows = sorted(rows_of(result), key=lambda row: row["doc_id"])
    expected = [
        reference_fill_in_middle(transform, *id_and_text)
        for id_and_text in enumerate(texts)
    ]
    assert select_columns(rows, " ".join(expected[0])) == expected
    assert {*column(rows, "form")} == {"plain", "psm", "spm"}
    assert 0 in column(rows, "middle_chars")
    assert column(rows, "restored") == [text or "" for text in texts]
    assert {*column(rows, "units")} == {"mine"}


def test_handles_null_negative_and_duplicate_ids_and_empty_input(spark):
    ids = [None, None, -5, 2**62, 2**62]
    text = "one two, three"
    transform = FillInMiddle()
    docs = documents(spark, [text] * 5, ids)
    assert column(transform.apply(docs), "output") == [
        reference_fill_in_middle(transform, doc_id, text)["output"] for doc_id in ids
    ]
    assert transform.restore(transform.apply(docs.limit(0))).collect() == []


def test_preserves_text_between_pattern_matches(spark):
    transform = FillInMiddle(r"[.!?] ", percent=100)
    result = transform.restore(
        transform.apply(documents(spark, ["One. Two! Three", "no end", "End. "] * 20))
    )
    assert collect_by_id(result, "n_units") == [3, 1, 1] * 20
    assert collect_by_id(result, "restored") == collect_by_id(result, "text")


def test_restore_passes_through_malformed_outputs(spark):
    rows = [
        (0, "<P>a<M>b", "psm"),
        (1, "<P>a<S>c<M>b", None),
        (2, None, "spm"),
        (3, "<P>a<S>c<M>b", "psm"),
    ]
    restored = FillInMiddle().restore(
        spark.createDataFrame(rows, "doc_id long, output string, form string")
    )
    assert collect_by_id(restored, "restored") == [
        "<P>a<M>b",
        "<P>a<S>c<M>b",
        "",
        "abc",
    ]


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<S>"), ("", "<M>", "<S>"), ("|p|", "|m|", "|s|")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        FillInMiddle(sentinels=sentinels)
