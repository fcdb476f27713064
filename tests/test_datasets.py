"""Cleaning any dataset and checking any database, on hand-written rows."""

from __future__ import annotations

import math

import pytest
from conftest import assert_same_as_sql

from innflow.__main__ import main
from innflow.operators.audit import check_database
from innflow.plans import audits, datasets
from innflow.plans import warehouse as wh

NAN = float("nan")


def test_cleaning_follows_the_tables_own_profile(spark):
    # 20 rows: 'sparse' has 3 nulls (15 %), 'some' has 2 (10 %), 'full' none but one NaN.
    rows = [(i, None if i < 3 else i, None if i in (5, 6) else "x", NAN if i == 7 else 1.0) for i in range(16)]
    rows += [(99, 1, "y", 0.0), (99, 2, "y", -0.0), (98, 1, "y", NAN), (98, 3, "y", NAN)]
    df = spark.createDataFrame(rows, "id int, sparse int, some string, full double")
    lake = wh.Lakehouse.fresh(spark, "datasets-test")
    run = datasets.clean_dataset(lake, "made_up", df)
    assert (run.rows_in, run.dropped_columns, run.null_rows_removed, run.duplicates_removed, run.rows_out) == (
        20, ["sparse"], 2, 2, 16,
    )
    assert set(run.nulls_after.values()) == {0}
    written = spark.table(lake.table(wh.TableSpec("silver", "made_up", df.schema))).collect()
    assert len(written) == 16 and sum(math.isnan(r["full"]) for r in written) == 2


def test_cleaning_never_changes_a_value(spark):
    df = spark.createDataFrame([(1, -0.0, [-0.0]), (1, -0.0, [-0.0])], "id int, x double, xs array<double>")
    lake = wh.Lakehouse.fresh(spark, "datasets-test")
    datasets.clean_dataset(lake, "zero", df)
    row = spark.table(lake.table(wh.TableSpec("silver", "zero", df.schema))).first()
    assert math.copysign(1, row["x"]) == math.copysign(1, row["xs"][0]) == -1


def test_empty_and_all_sparse_tables(spark):
    lake = wh.Lakehouse.fresh(spark, "datasets-test")
    run = datasets.clean_dataset(lake, "nothing", spark.createDataFrame([], "a int, b double"))
    assert (run.rows_in, run.dropped_columns, run.rows_out) == (0, [], 0)
    with pytest.raises(ValueError, match="every column"):
        datasets.clean_dataset(lake, "void", spark.createDataFrame([(None,)], "a int"))


def test_shop_tables_add_up(spark, odd):
    report = datasets.clean_shop_tables(spark, odd).collect()
    assert [r["table_name"] for r in report] == list(datasets.SHOP_TABLES)
    for r in report:
        assert r["rows_in"] == r["null_rows_removed"] + r["duplicates_removed"] + r["rows_out"] > 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_database_check_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(audits.live_database_check(spark, path), path, audits.LIVE_DATABASE_CHECK_SQL)


def test_check_from_the_command_line(spark):
    lake = wh.Lakehouse.fresh(spark, "check-test")
    lake.create_if_absent()
    lake.append(wh.REVENUE, spark.createDataFrame([(1, "A", None)] * 3, "hotel_id int, hotel_name string, revenue int"))
    odd_table = spark.createDataFrame([({"a": 1},), ({"a": 1},)], "m map<string,int>")
    odd_table.write.option("path", f"{lake.root}/gold/odd").saveAsTable(f"{lake.databases['gold']}.odd")
    summary = main(["check", "--database", lake.databases["gold"], "--expect", "revenue=2"], spark)
    found = {r["table_name"]: r for r in summary["findings"]}
    assert set(found) == {"revenue", "month_quarter_demand", "rooms_overview", "odd"}
    revenue = found["revenue"]
    assert (revenue["row_count"], revenue["duplicate_rows"], revenue["null_columns"], revenue["width"]) == (3, 2, ["revenue"], "above")
    assert found["rooms_overview"]["width"] == "equal" and found["rooms_overview"]["row_count"] == 0
    assert (found["odd"]["expected_columns"], found["odd"]["width"], found["odd"]["duplicate_rows"]) == (None, None, 1)


def test_check_of_an_empty_database(spark):
    lake = wh.Lakehouse.fresh(spark, "check-empty")
    spark.sql(f"CREATE DATABASE `{lake.databases['ops']}` LOCATION '{lake.root}/ops'")
    assert check_database(spark, lake.databases["ops"], {}).count() == 0
