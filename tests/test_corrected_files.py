"""Files sent again replace what they held before, in the items, quarantine and ranking."""

from __future__ import annotations

import pytest

from keyrank.streaming import corrected_files
from keyrank.streaming.corrected_files import current_items, current_quarantine, current_ranking, load_files


def _send(folder, **files):
    for name, lines in files.items():
        (folder / f"{name} [1].txt").write_text("".join(line + "\r\n" for line in lines), newline="")


def _ranking(spark, table):
    return [(r.weight, r.id) for r in current_ranking(spark, table, 3).orderBy("rnk").collect()]


def test_a_file_sent_again_replaces_its_content(spark, tmp_path, monkeypatch):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    landing.mkdir()
    _send(landing, a=["x,9", "y,8", "bad"], b=["z,8", "w,1", "v,2,more"], c=["u,7"])
    assert load_files(spark, str(landing), table, 3) == 3
    assert load_files(spark, str(landing), table, 3) == 0
    assert _ranking(spark, table) == [(9, "x"), (8, "z"), (7, "u")]
    assert [tuple(r) for r in current_quarantine(spark, table).collect()] == [("a [1].txt", 3, "bad", "too_few_fields")]

    _send(landing, a=["y,8"], c=[""])
    with monkeypatch.context() as stopped, pytest.raises(ZeroDivisionError):
        stopped.setattr(corrected_files, "top_n_per_group", lambda *_: 1 / 0)  # after the lines are written
        load_files(spark, str(landing), table, 3)
    assert _ranking(spark, table) == [(9, "x"), (8, "z"), (7, "u")]
    assert load_files(spark, str(landing), table, 3) == 2
    assert _ranking(spark, table) == [(8, "z"), (2, "v"), (1, "w")]
    assert sorted((r.file_name[0], r.line_no, r.id) for r in current_items(spark, table).collect()) == [("a", 1, "y"), ("b", 1, "z"), ("b", 2, "w"), ("b", 3, "v")]
    assert [r.reason for r in current_quarantine(spark, table).collect()] == ["blank"]
