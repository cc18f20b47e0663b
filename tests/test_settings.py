"""Test loading and validation of deployment settings. All credentials are dummy values."""

from pathlib import Path

import pytest

from placefeed.functions.geo import BoundingBox
from placefeed.settings import PASSWORD_VARIABLE, Settings, SettingsError

EXAMPLE_SETTINGS_PATH = str(Path(__file__).parent.parent / "examples" / "settings.ini")


def test_example_settings_configure_kafka_and_database(spark, monkeypatch):
    monkeypatch.setenv(PASSWORD_VARIABLE, "made-up-password")
    monkeypatch.setenv("PLACEFEED_KAFKA_SASL_JAAS_CONFIG", "made-up-login")
    settings = Settings.load(
        EXAMPLE_SETTINGS_PATH, {"kafka_group_id": "second", "rdbms_table": "other"}
    )
    topic = settings.topic()
    table = settings.table(spark)

    assert (topic.name, topic.group, table.name) == ("tweets", "second", "other")
    assert topic.write_options()["kafka.sasl.jaas.config"] == "made-up-login"
    assert table.database.credentials() == {
        "user": "loader",
        "password": "made-up-password",
    }
    assert "made-up" not in repr((settings, topic, table.database))
    assert settings.job("serve").interval == "30 seconds"


def test_parses_strings_into_typed_values():
    overrides = {
        "job_folder": "jobs",
        "box": "1,2, 3.5,4",
        "positions": "text: 1",
        "separator": r"\t",
    }
    settings = Settings.load(None, overrides)
    assert (settings.box, settings.separator) == (BoundingBox(1, 2, 3.5, 4), "\t")
    assert (settings.positions["text"], settings.positions["hashtags"]) == (1, 55)


@pytest.mark.parametrize(
    ("overrides", "complaint"),
    [
        ({"rdbms_password": "made-up"}, PASSWORD_VARIABLE),
        ({"kafka_topik": "tweets"}, "unknown settings: kafka_topik"),
        ({"job_folder": ""}, "job_folder is not set"),
        ({"box": "1, 2, 3"}, "cannot use box"),
        ({"positions": "colour:1"}, "unknown fields colour"),
        ({"sample_fraction": "3"}, "from 0 to 1"),
        (
            {"kafka_servers": "", "kafka_starting_offsets": "latest"},
            "needs kafka_servers",
        ),
        ({"table_key": "text"}, "table_key must be one of"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(overrides, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.load(EXAMPLE_SETTINGS_PATH, overrides)


def test_missing_file_or_destination_raises(tmp_path):
    with pytest.raises(SettingsError, match="cannot read"):
        Settings.load(str(tmp_path / "absent.ini"))
    with pytest.raises(SettingsError, match="set kafka_servers or topics_folder"):
        Settings("jobs").topic()
