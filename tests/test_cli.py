"""Test the CLI commands end to end, in the order of a typical daily warehouse workflow."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.samples import HEADER, csv_record, make_message, make_sale, write_csv_file
from tillhouse import cli
from tillhouse.schemas import SALE_MESSAGE_SCHEMA
from tillhouse.session import session_settings
from tillhouse.sources.jdbc import Database

FILES = "landing-a landing-b staging"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that maps each named option to a temp directory and returns sorted output lines without spaces."""
    write_csv_file(
        tmp_path / "landing-a" / "1.csv", HEADER, csv_record(make_sale(1.25))
    )
    write_csv_file(tmp_path / "landing-b" / "2.csv", HEADER, csv_record(make_sale(2)))

    def run_command(command: str, dir_options: str, *extra_args: str) -> list[str]:
        cli.main(
            [
                command,
                *[f"--{option}={tmp_path / option}" for option in dir_options.split()],
                *extra_args,
            ]
        )
        return sorted(capsys.readouterr().out.replace(" ", "").splitlines())

    return run_command


def test_refresh_append_refresh_loads_each_sale_exactly_once(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    messages = [
        make_message(1, 4),
        make_message(1, 4),
        make_message(2, 8, sale_date="soon"),
    ]
    pq.write_table(
        samples.make_arrow_table(messages, SALE_MESSAGE_SCHEMA),
        tmp_path / "inbox" / "1.parquet",
    )
    revenue_query_arg = """--statement=SELECT (SELECT sum(total_price) FROM fact_sales), monthly_revenue,
        (SELECT total_revenue FROM report_sales_by_store) FROM report_sales_by_time"""

    assert "|fact_sales|2|3.25|" in run("refresh", f"{FILES} warehouse")
    run("append", "warehouse", f"--arrivals={tmp_path / 'inbox'}")
    assert "|7.25|7.25|7.25|" in run("sql", "warehouse", revenue_query_arg)
    totals = run("refresh", f"{FILES} warehouse")
    assert {
        "|fact_sales|3|7.25|",
        "|staging_a|1|1.25|",
        "|appended_sales|1|4.0|",
    } < set(totals)
    run("watch-messages", "inbox live")
    run("append", "warehouse live")
    assert "|7.25|7.25|7.25|" in run("sql", "warehouse", revenue_query_arg)


def test_individual_steps_match_idempotent_full_refresh(run, spark, tmp_path):
    run("watch-files", FILES)
    assert "|a|1|0|0|0|1|" in run("load", FILES)
    assert "|fact_sales|2|2|2|" in run("snowflake", "staging warehouse")
    assert "|report_sales_by_store|1|3.25|1|" in run("marts", "warehouse")
    assert "|top_stores|1|" in run("check", "staging warehouse answers")
    assert "|fact_sales|dim_store|2|1|0|0|" in run("links", "warehouse")
    assert spark.read.parquet(*run("export", "warehouse exports")).count() == 2
    first_output, second_output = (
        run("refresh", FILES, f"--warehouse={tmp_path / 'new'}") for _ in range(2)
    )
    assert first_output == second_output
    assert "|fact_sales|2|0|0|0|" in run(
        "compare", "new differences", f"--old={tmp_path / 'warehouse'}"
    )

    database = Database.embedded(spark)
    database.replace(
        "till", samples.make_staging_tables(spark, [make_sale(), make_sale()])[0]
    )
    with session_settings(spark, {"spark.tillhouse.jdbc.url": database.url}):
        run("publish", "warehouse", "--tables=fact_sales")
        assert "|staging_a|3|" in run(
            "pull", "staging", "--source=a", "--table=till", "--split-column=id"
        )
    assert database.read(spark, "fact_sales", "sale_key").count() == 2


def test_query_command_writes_output_and_rejects_unknown_names(
    run, spark, tmp_path, awkward_dir
):
    run("query", "output", "--name=source_member_overlap", f"--data={awkward_dir}")
    assert spark.read.parquet(str(tmp_path / "output")).count() == 7
    with pytest.raises(SystemExit, match="Unknown query"):
        run("query", "data", "--name=nothing")
