"""Tests for the pipeline that builds recommendation candidates from play events and the video catalog."""

import math
import random

import pytest
from tests.support import collect_column, make_df
from tidemill.operators.recommend import plays
from tidemill.sources.tables import SCHEMAS
from tidemill.storage import materialize

FINISHED_PLAY_EVENT = {
    "hid": "v",
    "vid": "1",
    "cmdid": "13",
    "playevent": "end",
    "errorcode": "NULL",
    "realplaytime": "70000",
}


def run_clean_plays(*event_overrides):
    videos_df = make_df(
        SCHEMAS["video_catalog"], [{"vid": "1", "videotype": "movie"}] * 2
    )
    rows = [
        {**FINISHED_PLAY_EVENT, "servertime": "1/8/2018 6:02:09 PM", **overrides}
        for overrides in event_overrides
    ]
    return plays.clean_plays(make_df(SCHEMAS["play_events"], rows), videos_df)


def test_parses_midnight_and_noon_and_drops_invalid_timestamps():
    timestamps = [
        "1/8/2018 12:00:00 AM",
        "01/08/2018 12:00:00 PM",
        "2/30/2018 1:00:00 PM",
        "1/8/2018 1:00:00 pm",
        None,
    ]
    assert collect_column(
        run_clean_plays(*[{"servertime": ts} for ts in timestamps]), "hour", "ts"
    ) == [0, 12]


def test_unfinished_failed_and_unknown_plays_are_dropped():
    invalid_overrides = [
        {"playevent": "END"},
        {"errorcode": None},
        {"vid": "2"},
        {"realplaytime": "0"},
        {"hid": None},
    ]
    assert run_clean_plays({}, *invalid_overrides).count() == 1


def test_play_duration_prefers_device_timestamps():
    start_override = {"starttime": "2018-01-08 17:00:00"}
    end_times = ["2018-01-08 17:01:00", "2018-01-08 16:00:00", "soon"]
    plays_df = run_clean_plays(
        *[{**start_override, "endtime": end} for end in end_times],
        {"realplaytime": "1e5"}
    )
    assert collect_column(plays_df, "play_ms", "play_ms") == [1, 1, 60000, 70000]
