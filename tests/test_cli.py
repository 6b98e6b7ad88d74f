"""Test the CLI behaviour that schedulers rely on: exit codes, messages and published results."""

import pytest

from tests.support import assert_matches_definition, collect_rows, write_table
from vitrine.cli import main
from vitrine.models.catalog import SALES_MART
from vitrine.registry import QUERIES
from vitrine.scratch import generate_unique_name


@pytest.fixture(scope="module")
def published(spark, example, tmp_path_factory) -> list[str]:
    """Refresh a warehouse with a custom VIP threshold and return the CLI arguments to select it."""
    args = [
        "--warehouse",
        str(tmp_path_factory.mktemp("cli")),
        "--prefix",
        generate_unique_name("cli"),
    ]
    threshold_args = ["--segmentacao-vip-threshold", "5000"]
    assert main(["refresh", "--source", example, *args, *threshold_args], spark) == 0
    return args


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a command and reads its ``--output`` as a DataFrame."""

    def run_command(*arguments: str, exit_code: int = 0):
        output_path = str(tmp_path / generate_unique_name("output"))
        assert main([*arguments, "--output", output_path], spark) == exit_code
        return spark.read.parquet(output_path)

    return run_command


def test_reports_read_published_marts_and_accept_options(result_of, published):
    result = result_of("query", "report_top_customers", *published, "--set", "k=2")
    assert collect_rows(result, "cliente_id", "segmento_cliente") == [
        ("1", "VIP"),
        ("2", "VIP"),
    ]


def test_failed_check_exits_with_1_and_still_writes_report(
    result_of, published, caplog
):
    assert result_of("check", *published, exit_code=1).count() == 64
    assert "2 of 64 rules do not hold" in caplog.text


def test_sql_binds_parameters_and_rejects_writes(spark, result_of, published):
    statement = "SELECT id_venda FROM gold_fct_vendas WHERE canal_venda = :channel"
    result = result_of("sql", statement, *published, "--set", "channel=loja_fisica")
    assert collect_rows(result) == [("2",)]
    assert main(["sql", "DROP TABLE gold_fct_vendas", *published], spark) == 1


def test_export_writes_marts_to_database_configured_by_env_vars(
    spark, example, published, monkeypatch
):
    url = f"jdbc:derby:memory:{generate_unique_name('export')};create=true"
    monkeypatch.setenv("VITRINE_DB_URL", url)
    monkeypatch.setenv("VITRINE_DB_SCHEMA", "app")
    assert main(["export", *published], spark) == 0
    assert_matches_definition(spark.read.jdbc(url, SALES_MART), SALES_MART, example)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("load --source {0}/none --warehouse {0}", "cannot read source vendas"),
        (
            "transform --warehouse {0} --prefix never_loaded",
            "raw.vendas is not published",
        ),
        ("transform --warehouse {0} --source {0}/none", "cannot read source vendas"),
        ("query full_refresh --warehouse {0}", "give --source"),
        ("query report_top_customers --source {0} --set n=2", "this query has: k"),
        ("query report_top_customers --source {0} --set k=two", "option k"),
    ],
)
def test_failure_exits_with_1_and_logs_error(
    spark, tmp_path, caplog, arguments, message
):
    assert main([arg.format(tmp_path) for arg in arguments.split()], spark) == 1
    assert message in caplog.text


def test_store_can_be_merged_compacted_and_queried(
    spark, result_of, hostile, tmp_path, capsys
):
    store_args = ["--store", str(tmp_path / "store")]
    mart_args = ["--maintain", SALES_MART]
    merge_args = [
        "merge",
        "--source",
        hostile,
        *store_args,
        *mart_args,
        "--sources",
        "vendas",
    ]
    assert (
        main(merge_args, spark) == main([*merge_args, "--suffix", "_delta"], spark) == 0
    )
    assert main(["compact", *store_args, *mart_args], spark) == 0
    obsolete = [
        folder.rpartition("/")[2] for folder in capsys.readouterr().out.splitlines()
    ]
    assert obsolete == ["0000000000.snapshot", "0000000001.changes"] * 2

    totals = result_of("query", "report_sales_totals", *store_args)
    assert_matches_definition(totals, "grown_report_sales_totals", hostile)


def test_land_and_stream_ingest_incoming_files(spark, result_of, tmp_path):
    sale = (7, "2024-03-01", 1, 10, "ecommerce", 2, "5")
    write_table(tmp_path / "inbox" / "first.parquet", "vendas", [sale])
    inbox_args = ["--inbox", f"vendas={tmp_path / 'inbox'}"]
    raw_dir = str(tmp_path / "raw")
    store_dir = str(tmp_path / "store")
    assert main(["land", *inbox_args, "--into", raw_dir], spark) == 0
    assert (
        main(
            ["stream", *inbox_args, "--store", store_dir, "--maintain", SALES_MART],
            spark,
        )
        == 0
    )
    for input_args in (["--source", raw_dir], ["--store", store_dir]):
        totals = result_of("query", "report_sales_totals", *input_args)
        assert collect_rows(totals) == [(2024, 3, 10, 2, 1, 10)]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    assert all(descriptions.values())


def test_transform_obsolete_margins_and_erase_run_on_published_warehouse(
    spark, published, example, capsys
):
    assert main(["transform", *published, "--models", "dimensional"], spark) == 0
    assert main(["transform", *published, "--models", "platinum"], spark) == 1
    capsys.readouterr()
    assert main(["obsolete", *published], spark) == 0
    assert len(capsys.readouterr().out.splitlines()) == 6
    assert main(["margins", "--source", example, *published], spark) == 0
    assert main(["erase", *published, "--retention-date", "2000-01-01"], spark) == 0
