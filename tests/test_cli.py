"""Tests for the command-line interface."""

from datetime import date

import pytest

from ordermill import cli
from ordermill.storage.warehouse import Warehouse
from tests.support.tables import order, shipment, write_files, write_tables


@pytest.mark.parametrize("job", cli.JOBS)
def test_help_shows_job_description(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([job.__name__, "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_analysis_result_is_printed_and_saved(spark, source, output, capsys):
    write_tables(source, fact_reviews=[(1, 2), (1, 5)])
    limit_args = ["--limits", '{"fact_reviews": {"review": [3, 5]}}']
    cli.main(
        [
            "check_column_limits",
            "--source",
            str(source),
            "--output",
            output,
            *limit_args,
        ]
    )
    saved_df = Warehouse(spark, output).table("check_column_limits").read()
    assert saved_df.collect() == [("fact_reviews", "review", 2, 1, 2, 5)]
    assert "violations" in capsys.readouterr().out


def test_checks_and_manifest_report_failure_through_exit_code(spark, source):
    write_tables(source, fact_orders=[order(1, None, quantity=0)])
    check_args = ["check_order_amounts", "--source", str(source), "--fail-if"]
    assert cli.main([*check_args, "problem = 'wrong_total'"]) == 0
    assert cli.main([*check_args, "problem = 'bad_quantity'"]) == 3
    write_files(source, {"reviews/2022-09-01/a.csv": ["product_id,review", "1,5"]})
    assert cli.main(["input_manifest", "--source", str(source)]) == 3
