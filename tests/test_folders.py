"""Tests for listing directories through the Spark session's file system."""

from unittest import mock

from tideweir.folders import Location


def test_listing_returns_sorted_unmodified_names(spark, tmp_path):
    names = ["b", "a, b", "part=10%3A30", "two\nlines", "é🙂", " padded ", "{x}#?"]
    assert (
        Location(spark, tmp_path).names()
        == Location(spark, tmp_path / "missing").names()
        == []
    )
    for name in names:
        (tmp_path / name).mkdir()
    assert Location(spark, tmp_path).names() == sorted(names)


def test_listing_avoids_per_entry_jvm_calls(spark, tmp_path):
    for index in range(500):
        (tmp_path / str(index)).mkdir()
    client = spark.sparkContext._gateway._gateway_client
    with mock.patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        assert len(Location(spark, tmp_path).names()) == 500
    method_calls = [
        call
        for call in send_command_spy.call_args_list
        if call.args[0].startswith("c\n")
    ]
    assert 0 < len(method_calls) < 20
