"""The SQL views, table function and parameterised query agree with the DataFrame queries."""

import os

from compare import same_rows, spark_rows
from tickwise.operators.signals import rule_alert_message
from tickwise.plans import sql, stored


def test_table_function_equals_dataframe_query(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    want = spark_rows(stored.golden_crosses_lookback(spark, base))
    assert len(want) > 0
    assert same_rows(spark_rows(sql.golden_crosses_sql(spark, base)), want) == ""
    two_days = spark.sql("SELECT * FROM get_golden_crosses(p_hours => 48)")
    assert same_rows(spark_rows(two_days),
                     spark_rows(stored.golden_crosses_lookback(spark, base, hours=48))) == ""


def test_views_and_parameterised_query(spark, data_root):
    base = os.path.join(data_root, "odd")
    sql.register(spark, base)
    view = spark.table("latest_stock_data")
    assert same_rows(spark_rows(view), spark_rows(stored.latest_snapshot(spark, base))) == ""
    assert same_rows(spark_rows(sql.latest_bar(spark)), spark_rows(stored.latest_bar(spark, base))) == ""


def test_rule_alert_messages(spark):
    df = spark.createDataFrame([("AAA", "golden_cross", 1.005), ("B B", "high_volume", 12.0)],
                               "symbol string, type string, price double")
    texts = [r[0] for r in df.select(rule_alert_message()).collect()]
    assert texts[0].startswith("AAA golden cross") and texts[1].endswith("at 12.00")
