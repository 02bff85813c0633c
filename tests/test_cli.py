"""End-to-end CLI tests, from the initial build to a streaming update."""

import pytest

from tests.builders import line, order, write_csv
from tillhouse.cli import main
from tillhouse.feeds import ORDER_ITEMS, ORDERS


def test_builds_updates_publishes_and_queries_warehouse(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")

    def write_batch(name: str, status: str) -> list[str]:
        write_csv(
            tmp_path / name / "orders" / "a.csv", ORDERS, [order(name, status=status)]
        )
        write_csv(tmp_path / name / "items" / "a.csv", ORDER_ITEMS, [line(name, name)])
        return [f"--{feed}={tmp_path / name / feed}" for feed in ("orders", "items")]

    def run_cli(command: str, *args: str) -> str:
        main([command, warehouse, *args])
        return capsys.readouterr().out

    (tmp_path / "rules.json").write_text('{"invalid_statuses": ["refunded"]}')
    run_cli(
        "rebuild",
        *write_batch("first", "delivered"),
        f"--rules={tmp_path / 'rules.json'}",
    )
    second_batch_args = write_batch("second", "refunded")
    run_cli("merge", "monday", second_batch_args[0])
    assert "20.00|" in run_cli("refresh", "tuesday", *second_batch_args)
    run_cli("watch", *write_batch("third", "cancelled"), "--add", "daily_totals")

    assert "|30.00" in run_cli("publish")
    assert "30.00|" in run_cli("withdraw", "2020-01-01", "2020-01-08")
    assert "|20.00" in run_cli(
        "sql", "SELECT sum(lifetime_value) FROM vw_customer_kpis"
    )
    assert "|3 " in run_cli("sql", "SELECT total_orders FROM daily_totals")
    run_cli("query", "revenue_summary", f"--parquet={tmp_path / 'out'}")
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [(30, 0, 30, 20)]
    assert f"{warehouse}/data/fact_sales/" in run_cli("obsolete")


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Valid net revenue month by month" in capsys.readouterr().out


def test_missing_warehouse_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["publish", str(tmp_path)])
