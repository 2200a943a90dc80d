"""Inputs at the edge of what the sources promise; all rows are made up for the tests."""

import pytest
from pyspark.sql import types as T

from tillroll.functions.dates import order_time
from tillroll.sources import catalogue, rawfiles, snapshots, storage

ORDER = '{"order_id": "O1", "order_timestamp": "2025-03-01T10:00:00", "store_id": "S1", "items": []}'


@pytest.mark.parametrize("body", [f'[{ORDER}], "x": 1', f"[{ORDER}]}} garbage", f"[{ORDER}".replace('"', "'") + "]", "[null]", f"[{ORDER}] [", "{}"])
def test_bodies_that_are_not_one_array_of_orders_are_rejected(spark, body):
    files = spark.createDataFrame([("a", 20250301, body), ("b", 20250301, f" [{ORDER}]\n")], "file_name string, batch_id int, body string")
    assert {r.file_name: r.status for r in rawfiles.parse_files(files).collect()} == {"a": "rejected", "b": "accepted"}


def test_time_that_ends_in_a_line_break_is_no_time(spark):
    times = spark.createDataFrame([("2025-03-01T10:00:00\n",), ("2025-03-01T10:00:00",)], "t string")
    assert [r[0] is None for r in times.select(order_time("t")).collect()] == [True, False]


def test_snapshots_keep_spaces_in_ids(spark):
    mart = spark.createDataFrame([(20250301, "S017", 5), (20250301, "S017 ", 7)], "date_id int, store_id string, daily_store_revenue long")
    folder = storage.new_run_folder(spark, "test-snapshots")
    snapshots.export_mart(mart, "daily_store_revenue", folder)
    text = spark.read.text(f"{folder}/dt=20250301/daily_store_revenue.csv", wholetext=True).first().value
    assert text == "store_id,daily_store_revenue\nS017,5\nS017 ,7\n"


def test_catalogue_csv_quoting_and_column_order(spark, tmp_path):
    schema = T.StructType([T.StructField("category_id", T.StringType()), T.StructField("category_name", T.StringType())])
    (tmp_path / "good.csv").write_text('category_id,category_name\nC1,"say ""hi"", ok"\n')
    (tmp_path / "swapped.csv").write_text("category_name,category_id\nBread,C1\n")
    assert catalogue.read_csv(spark, str(tmp_path / "good.csv"), schema).first().category_name == 'say "hi", ok'
    with pytest.raises(Exception, match="(?i)header"):
        catalogue.read_csv(spark, str(tmp_path / "swapped.csv"), schema).collect()
