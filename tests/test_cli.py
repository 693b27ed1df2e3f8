import pytest

from tests.support import assert_results_equal, collect_sorted_rows, run_reference_query
from tillhouse import cli
from tillhouse.jobs import find_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())


def test_job_accepts_options_and_writes_output(spark, odd_extracts, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "silver_employees",
                odd_extracts,
                "--as-of",
                "2025-12-31",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_results_equal(
        spark.read.parquet(output_path),
        run_reference_query(odd_extracts, "silver_employees"),
    )


def test_exit_codes_distinguish_failed_loads_from_failed_checks(
    spark, odd_extracts, empty_extracts, tmp_path
):
    assert (
        cli.main(["silver_stores", str(tmp_path / "nowhere")]) == cli.EXIT_LOAD_FAILED
    )
    assert (
        cli.main(["audit_contract_violations", odd_extracts]) == cli.EXIT_CHECK_FAILED
    )
    assert cli.main(["audit_contract_violations", empty_extracts]) == 0


def test_sql_exposes_layers_as_databases(spark, warehouse, extracts):
    query = """
        SELECT count(*) AS joined, (SELECT count(*) FROM silver.load_log WHERE status = 'SUCCESS') AS loaded
        FROM gold.fact_store_sales JOIN gold.dim_date USING (date_key)
    """
    assert collect_sorted_rows(cli.sql(spark, warehouse.root.uri, query)) == [
        (run_reference_query(extracts, "store_sales").num_rows, 19)
    ]


def test_sql_reads_empty_table(spark, empty_extracts, tmp_path):
    cli.main(["silver_stores", empty_extracts, "--target", str(tmp_path)])
    stores_df = cli.sql(spark, str(tmp_path), "SELECT * FROM silver.stores")
    assert_results_equal(
        stores_df, run_reference_query(empty_extracts, "silver_stores")
    )
