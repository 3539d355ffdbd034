"""Test cross-validation of the spam model."""

from statistics import mean

from tests.support.tables import (
    Tables,
    assert_same_rows,
    group_rows,
    select_columns,
    rows_of,
)
from tideweir.jobs.mail import evaluate_spam_filter
from tideweir.plans import mail
from tideweir.sinks.tables import read_table


def test_each_labelled_email_is_scored_once_and_duplicates_share_a_fold(spark, tables):
    result = rows_of(mail.spam_model_cross_validation(spark, tables.folder))
    emails = {
        row["email_id"]: row
        for row in tables.rows("emails")
        if row["spam_label"] in (0, 1)
    }
    assert_same_rows(
        select_columns(result, "email_id spam_label"),
        select_columns(emails.values(), "email_id spam_label"),
    )
    results_by_text = {}
    for row in result:
        fold_and_score = (row["fold"], row["spam_score"])
        assert row["fold"] in range(5)
        assert 0 <= row["spam_score"] <= 1
        assert row["spam_flag"] == (row["spam_score"] > 0.5)
        assert (
            results_by_text.setdefault(
                emails[row["email_id"]]["message"] or "", fold_and_score
            )
            == fold_and_score
        )


def test_held_out_balanced_accuracy_and_quality_report(spark, data_folder, tmp_path):
    result = rows_of(
        evaluate_spam_filter(
            spark, Tables(data_folder / "sf0.01").path("emails"), str(tmp_path)
        )
    )
    rows_by_label = group_rows(result, "spam_label")
    assert (
        mean(
            mean(row["spam_flag"] == label for row in rows)
            for label, rows in rows_by_label.items()
        )
        >= 0.85
    )
    expected = {
        "fold": None,
        "emails": len(result),
        "precision": mean(row["spam_label"] for row in result if row["spam_flag"]),
        "recall": mean(row["spam_flag"] for row in rows_by_label[1]),
    }
    assert_same_rows(
        read_table(spark, f"{tmp_path}/quality").where("fold IS NULL"), [expected]
    )
