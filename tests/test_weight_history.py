"""The table of current weights: versions, replay, repeated deliveries and stopped merges."""

from __future__ import annotations

import datetime as dt

import pytest

from keyrank.streaming.weight_history import current_weights, merge_delivery, versions, weight_changes

DELIVERIES = [
    [("a", 5, 1, 10), ("b", 5, 2, 20), ("b", 5, 3, 21), (None, 9, 4, 1), ("c", 1, 5, None)],
    [("a", 4, 6, 99), ("b", 6, 7, None), ("c", 0, 8, 7), ("d", 1, 9, 4), ("d", 1, 9, 4)],
    [("a", 7, 10, 10), ("b", 5, 11, 8), ("c", 2, 12, 3), ("d", 2, 13, 5)],
]
TABLES = [{"a": 10, "b": 21}, {"a": 10, "d": 4}, {"a": 10, "c": 3, "d": 5}]


def _records(spark, rows):
    rows = [(item, dt.datetime(2024, 1, 1, second), rec, weight) for item, second, rec, weight in rows]
    return spark.createDataFrame(rows, "item_id string, recorded_at timestamp, rec_id long, weight int")


def test_every_version_stays_readable_and_its_changes_lead_to_it(spark, tmp_path):
    table = str(tmp_path)
    for version, rows in enumerate(DELIVERIES):
        merge_delivery(spark, table, version, _records(spark, rows))
        merge_delivery(spark, table, version, _records(spark, rows))  # delivered again
    changes = weight_changes(spark, table).collect()
    replayed = {}
    for version, want in enumerate(TABLES):
        assert dict(map(tuple, current_weights(spark, table, version).collect())) == want
        for c in changes:
            if c.version == version:
                assert replayed.get(c.item_id) == c.old_weight
                assert c.change == ("insert" if c.old_weight is None else "delete" if c.new_weight is None else "update")
                replayed[c.item_id] = c.new_weight
        assert {item: weight for item, weight in replayed.items() if weight is not None} == want
    assert len(changes) == 6


def test_a_merge_that_stops_before_its_last_step_changes_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path)
    merge_delivery(spark, table, 3, _records(spark, DELIVERIES[0]))
    second = _records(spark, DELIVERIES[1])
    with monkeypatch.context() as stopped, pytest.raises(ZeroDivisionError):
        stopped.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)  # names the new version
        merge_delivery(spark, table, 4, second)
    assert list(versions(spark, table)) == [3]
    assert dict(map(tuple, current_weights(spark, table).collect())) == TABLES[0]
    merge_delivery(spark, table, 4, second)
    assert dict(map(tuple, current_weights(spark, table).collect())) == TABLES[1]
    with pytest.raises(ValueError):
        merge_delivery(spark, table, 2, second)
