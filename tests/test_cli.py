"""End-to-end CLI tests, from warehouse initialization to export."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from fundlake.cli import main
from tests.feeds import (
    MON,
    THU,
    TUE,
    WED,
    amount,
    make_bar,
    history,
    make_listing,
    make_quote,
)
from tests.support import rows


def test_end_to_end_from_init_to_export(warehouse, feeds, tmp_path, capsys):
    feeds.land("stored_bars", make_bar("159915.SZ", MON, amount=5.0))
    feeds.land("listings", make_listing("sh.510001"))
    feeds.land(
        "kline_payloads", history("510001", {MON: 4.0}), make_quote("510001", TUE, 4.1)
    )
    feeds.land("amount_bars", amount("510001", MON, 400.0))
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "bars.csv").write_text(
        f"symbol,日期,开盘,最高,最低,收盘\n510001,{WED},4,4,4,4\n510001,x,4,4,4,4",
        "utf-8",
    )
    warehouse_args = ["--warehouse", warehouse.root]
    landing_args = ["--landing", feeds.folder]

    assert main(["init", *warehouse_args, "--snapshot", feeds.folder]) == 0
    assert main(["backfill", *warehouse_args, *landing_args]) == 0
    assert main(["repair-amounts", *warehouse_args, *landing_args]) == 0
    assert main(["update", *warehouse_args, *landing_args, "--date", str(TUE)]) == 0
    assert main(["load-files", *warehouse_args, str(tmp_path / "files")]) == 0
    assert main(["export", *warehouse_args, str(tmp_path / "export")]) == 0
    assert main(["status", *warehouse_args]) == 0
    assert (
        main(
            [
                "sql",
                *warehouse_args,
                "SELECT sum(amount) AS total FROM etf_daily",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )

    assert rows(warehouse.bars.read(), "date", "amount") == [
        (MON, 5.0),
        (MON, 400.0),
        (TUE, 0.0),
        (WED, None),
    ]
    assert (
        json.loads((tmp_path / "export" / "manifest.json").read_text())["tables"][
            "etf_daily"
        ]["record_count"]
        == 4
    )
    assert pq.read_table(tmp_path / "out").to_pylist() == [{"total": 405.0}]
    assert "etf_daily: 1 rows written; dropped D1=1" in capsys.readouterr().out


def test_failure_and_locked_warehouse_return_distinct_exit_codes(
    warehouse, feeds, tmp_path
):
    (tmp_path / "options").write_text(
        f"# where things are\n--warehouse '{warehouse.root}'\n--landing '{feeds.folder}'"
    )
    path_args = [f"@{tmp_path / 'options'}"]
    assert main(["load-tabular", *path_args]) == 1
    with warehouse.exclusive():
        assert (
            main(["schedule", *path_args, "--first", str(MON), "--last", str(THU)]) == 3
        )
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", feeds.folder])
