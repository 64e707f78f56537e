"""A merge that stops while it replaces partitions loses no plays."""

import shutil

import pytest
from pyspark.sql import functions as F

from gridiron.sources import feed
from gridiron.sources.tables import read_plays


@pytest.mark.parametrize("moment", ["before", "while"])
def test_rerun_after_a_stop(spark, sf0001, tmp_path, monkeypatch, moment):
    plays = read_plays(spark, sf0001)
    late = F.pmod(F.xxhash64("play_id"), F.lit(2)) == 0
    table = str(tmp_path / "plays")
    feed.merge_plays(spark, plays.where(~late), table)

    def stops(*_):
        if moment == "while":  # the old files are gone, the new ones not there yet
            for month in tmp_path.glob("plays/play_month=*"):
                shutil.rmtree(month)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(feed, "_replace_partitions", stops)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            feed.merge_plays(spark, plays.where(late), table)
    feed.merge_plays(spark, plays.where(late).limit(1), table)
    found, expected = feed.read_current_plays(spark, table), feed.latest_per_play(plays)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
