"""Alarms for stores that fall silent, across restarts and replays."""

from __future__ import annotations

from tillroll.sources import storage
from tillroll.streaming import silence


def test_alarms_fire_once_and_clear(spark):
    table = storage.new_run_folder(spark, "silence-test")
    present = {"S1": range(1, 31), "S2": [1, 2, 12, 30], "S3": [5], None: range(1, 31)}

    def take(epoch, first, last):
        rows = [(store, batch) for store, days in present.items() for batch in days if first <= batch <= last]
        silence.watch_stores(spark.createDataFrame([*rows, *rows], "store_id string, batch_id int"), table, epoch)
        return {tuple(r) for r in silence.silences(spark, table).collect()}

    assert take(0, 1, 8) == set()
    assert take(1, 9, 9) == {("S2", 2, 9, None)}
    # A batch that fails half way runs again.
    assert take(2, 10, 12) == take(2, 10, 12) == {("S2", 2, 9, 12), ("S3", 5, 12, None)}
    assert take(3, 13, 30) == {("S2", 2, 9, 12), ("S3", 5, 12, None), ("S2", 12, 19, 30)}
