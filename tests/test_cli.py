import pytest

from spokeline.cli import main
from spokeline.queries import named_queries
from spokeline.sources.datasets import customer_accounts
from tests.support import HEADER, collect_sorted_rows

CSV_ROW = '1,2024-10-01 08:00:00,,5,"1,200.0",1,Alder,2,Birch,Subscriber,,'


def test_files_to_metrics_with_custom_topic_name(spark, tmp_path):
    input_dir = tmp_path / "deliveries"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "trips.csv").write_text(f"{HEADER}\n{CSV_ROW}\n{CSV_ROW}\n")
    (input_dir / "narrow.csv").write_text("trip_id\n1\n")
    common_args = [
        "--topics",
        str(tmp_path / "topics"),
        "--metric",
        "trip-count-by-day=daily.counts",
    ]

    exit_code = main(
        [
            "files-to-metrics",
            str(input_dir),
            "--state",
            f"{tmp_path}/state",
            *common_args,
        ]
    )

    assert exit_code == 1
    assert main(["show-metrics", "--output", output_dir, *common_args]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [("2024-10-01", 2)]


def test_load_query_and_drop_table(spark, workspace, data_dir):
    customers_table = workspace.table("customers")
    counts_table = workspace.table("counts")
    main(["load-customers", customers_table, "--data", data_dir])
    main(
        [
            "sql",
            f"SELECT count(*) AS customers FROM {customers_table}",
            "--into",
            counts_table,
        ]
    )
    main(["drop-table", customers_table])

    assert collect_sorted_rows(spark.table(counts_table)) == [
        (customer_accounts(spark, data_dir).count(),)
    ]
    assert not spark.catalog.tableExists(customers_table)


def test_named_query_prints_results(spark, data_dir, capsys):
    assert main(["query", "trip_count_by_day", "--data", data_dir]) == 0
    assert "tripCount" in capsys.readouterr().out


def test_ingest_reports_missing_path(spark, tmp_path, caplog):
    assert (
        main(["ingest", str(tmp_path / "absent.csv"), "--topics", str(tmp_path)]) == 1
    )
    assert "Path does not exist" in caplog.text


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert named_queries().keys() <= set(capsys.readouterr().out.split())
