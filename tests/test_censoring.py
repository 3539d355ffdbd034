"""Tests for blocklist term usage and the trained sentiment model. All text is synthetic."""

import random
from statistics import mean

import pytest

from tests.support import by_hand
from tests.support.tables import Tables, assert_same_rows, column, create_df, rows_of
from tests.test_streaming import run_to_parquet
from tideweir.jobs import chat
from tideweir.models.sentiment import classify_sentiment, training_examples
from tideweir.operators.censoring import Censor, term_usage
from tideweir.sinks.tables import read_table
from tideweir.sources.files import stream_files
from tideweir.sources.schemas import BANNED_TERMS, CHAT_EVENTS


def create_banned_terms_df(spark, terms):
    return spark.createDataFrame(list(enumerate(terms))[::-1], BANNED_TERMS)


def test_blocklist_dry_run_reports_every_term_and_matches_streaming_output(
    spark, awkward, tmp_path
):
    terms = by_hand.load_banned_terms(awkward)
    create_banned_terms_df(spark, terms).write.parquet(f"{tmp_path}/terms")
    report_df = chat.try_blocklist(
        spark, awkward.path("chat_events"), f"{tmp_path}/terms", str(tmp_path)
    )
    assert_same_rows(
        report_df, by_hand.compute_term_usage(terms, awkward.rows("chat_events"))
    )
    stream_df = stream_files(spark, awkward.path("chat_events"), CHAT_EVENTS)
    masked_df = Censor(create_banned_terms_df(spark, terms), 60).apply(
        stream_df, "chat_message", "censored_message", hits="hits"
    )
    assert_same_rows(
        run_to_parquet(masked_df, tmp_path), read_table(spark, tmp_path / "trial")
    )


@pytest.mark.parametrize("max_chars", [10_000, 250], ids=["one broadcast", "several"])
def test_usage_of_overlapping_duplicate_and_asterisk_terms_matches_sequential_masking(
    spark, max_chars
):
    rng = random.Random(2)

    def random_text(max_length):
        return "".join(rng.choices("aaAb   **.\x01", k=rng.randint(1, max_length)))

    terms = [random_text(5) for _ in range(90)]
    rows = [
        {"chat_message": random_text(16), "room": rng.choice("rRs")}
        for _ in range(3_000)
    ]
    masked_df = Censor(create_banned_terms_df(spark, terms), max_chars).apply(
        create_df(spark, rows), "chat_message", "masked", "hits"
    )
    usage_df = term_usage(
        create_banned_terms_df(spark, terms), masked_df, "hits", "room"
    ).withColumnRenamed("groups", "rooms")
    assert_same_rows(usage_df, by_hand.compute_term_usage(terms, rows))


def test_chat_job_trains_model_that_outperforms_lexicon_on_holdout_set(
    spark, data_folder, tmp_path
):
    tables = Tables(data_folder / "sf0.1")
    events_df, scores_df = (
        spark.read.parquet(tables.path(name)) for name in ("chat_events", "chat_scores")
    )
    paths = f"{tmp_path}/inbox", tables.path("word_list"), f"{tmp_path}/output"
    is_test = "pmod(xxhash64(chat_message), 4) = 0"
    for split_filter in (f"NOT {is_test}", is_test):
        events_df.where(split_filter).write.mode("append").parquet(paths[0])
        chat.censor_and_score(spark, *paths, scores=tables.path("chat_scores"))

    predictions = dict(
        read_table(spark, f"{paths[2]}/scored")
        .where(is_test)
        .select("chat_message", "label")
        .collect()
    )
    baseline_rows = rows_of(
        classify_sentiment(
            training_examples(events_df.where(is_test), scores_df), "chat_message"
        )
    )
    accuracy = mean(
        predictions[row["chat_message"]] == row["verdict"] for row in baseline_rows
    )
    assert len(set(column(baseline_rows, "chat_message"))) > 500
    assert accuracy > max(
        0.93, mean(row["label"] == row["verdict"] for row in baseline_rows)
    )
