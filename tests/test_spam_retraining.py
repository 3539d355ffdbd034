"""Tests for spam model training, comparison and promotion, using synthetic emails."""

import random
from datetime import UTC, datetime
from statistics import mean

import pytest

from tests.support.tables import column, group_rows, get_physical_plan, rows_of
from tideweir.jobs import mail
from tideweir.models.spam import predict_spam
from tideweir.sinks.tables import read_table
from tideweir.sources.files import CSV_DIALECT
from tideweir.sources.schemas import EMAILS


def day(day_of_month):
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Write an email dataset with concept drift: the spam keyword changes after the first day."""
    rng, rows = random.Random(1), []
    for email_id in range(360):
        received_at = day(1 + email_id // 120)
        is_spam = email_id % 4 == 0
        words = [f"w{rng.randrange(60)}" for _ in range(8)] + [
            ["Lottery", "pills"][email_id >= 120]
        ] * is_spam
        rows.append((email_id, received_at, " ".join(words), int(is_spam)))
    rows += [
        rows[-1],
        (400, day(3), rows[0][2], 1),
        (401, day(3), "unlabelled", None),
        (402, day(3), None, 0),
    ]
    path = str(tmp_path_factory.mktemp("feed") / "emails")
    spark.createDataFrame(rows, EMAILS).coalesce(1).write.parquet(path)
    return path


def accuracy(rows, score_col):
    rows_by_label = group_rows(rows, "spam_label")
    return mean(
        mean((row[score_col] > 0.5) == label for row in group)
        for label, group in rows_by_label.items()
    )


def test_better_model_is_promoted_and_scores_stream_without_python_udfs(
    spark, feed, tmp_path
):
    output = f"{tmp_path}/output"
    rows = rows_of(
        mail.retrain_spam_filter(
            spark, feed, output, serving_until=day(2), candidate_until=day(3)
        )
    )
    assert sorted(column(rows, "email_id")) == [*range(240, 360), 402]
    assert (
        accuracy(rows, "serving_score") < 0.7 < 0.95 < accuracy(rows, "candidate_score")
    )
    assert all(
        row["promoted"] and row["spam_flag"] == (row["candidate_score"] > 0.5)
        for row in rows
    )
    report = read_table(spark, f"{output}/report").select(
        "model", "training_rows", "in_service", "accuracy"
    )
    assert sorted(report.collect()) == [
        ("candidate", 240, True, pytest.approx(accuracy(rows, "candidate_score"))),
        ("serving", 120, False, pytest.approx(accuracy(rows, "serving_score"))),
    ]

    emails = spark.read.parquet(feed)
    assert "Python" not in get_physical_plan(
        predict_spam(emails, mail.load_active_model(spark, output))
    )
    emails.write.options(**CSV_DIALECT).csv(f"{tmp_path}/inbox")
    stream_scores = dict(
        mail.flag_spam(spark, f"{tmp_path}/inbox", output)
        .select("email_id", "spam_score")
        .collect()
    )
    assert [stream_scores[row["email_id"]] for row in rows] == column(
        rows, "candidate_score"
    )


def test_missing_class_yields_neutral_scores_and_tie_skips_promotion(
    spark, feed, tmp_path
):
    spark.read.parquet(feed).where("spam_label = 0 OR email_id >= 120").write.parquet(
        f"{tmp_path}/feed"
    )
    cutoffs = {"serving_until": day(1), "candidate_until": day(2)}
    result = mail.retrain_spam_filter(
        spark, f"{tmp_path}/feed", f"{tmp_path}/output", **cutoffs
    )
    assert result.drop("email_id", "spam_label").distinct().collect() == [
        (0.5, 0.5, False, 0)
    ]


def test_both_model_types_are_evaluated_on_same_held_out_folds(spark, feed):
    metrics_by_model = group_rows(
        rows_of(mail.compare_spam_models(spark, feed, folds=2)), "model", "fold"
    )
    assert column(metrics_by_model["regression"], "emails") == column(
        metrics_by_model["word_evidence"], "emails"
    )
    assert sum(column(metrics_by_model["regression"], "emails")) == 362
    assert (
        min(row["accuracy"] for rows in metrics_by_model.values() for row in rows)
        > 0.85
    )
