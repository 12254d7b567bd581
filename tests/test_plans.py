"""Physical-plan properties: no Python in any plan, narrow alerting, pruned scans, and
partial aggregation before every shuffle of a hot key."""

import pytest

from tidewater.plans import comments, persons, records, sensor


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [
    (sensor, "threshold_alerts"), (sensor, "alert_counts_by_station"), (sensor, "approx_pollutant_quantiles"),
    (comments, "word_count"), (comments, "vocabulary_counts"), (comments, "month_counts_by_product"),
    (persons, "join_outer"), (persons, "orders_per_person"), (records, "latest_records"),
    (records, "answer_get_requests_as_of"), (records, "record_write_bursts"),
    (sensor, "station_daily_summary"), (sensor, "reading_arrival_delay"), (comments, "redelivered_files"),
    (records, "record_key_history"), (records, "record_store_size_by_day"), (records, "merge_records"),
    (persons, "join_mixed_text"),
]


@pytest.mark.parametrize("module,name", BATCH_QUERIES)
def test_no_python_udfs(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_alerts_are_narrow_and_pruned(spark, sf0001):
    from tidewater.operators import alerts as A
    from tidewater.sources.tables import read_table

    plan = _plan(sensor.threshold_alerts(spark, sf0001))
    assert "hashpartitioning" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    lines = read_table(spark, sf0001, "sensor_lines")
    assert "Exchange" not in _plan(A.threshold_alerts(A.parse_readings(lines)))


def test_counts_aggregate_partially_before_shuffle(spark, sf0001):
    for df in (comments.word_count(spark, sf0001), records.latest_records(spark, sf0001),
               sensor.alert_counts_by_station(spark, sf0001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan


def test_text_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(comments.word_count_by_product(spark, sf0001))
    assert "ReadSchema: struct<product_id:bigint,content:string>" in plan
    plan = _plan(comments.month_label_rejects(spark, sf0001))
    assert "ReadSchema: struct<line_id:bigint,file_name:string,value:string>" in plan


def test_record_key_filter_runs_before_the_aggregation(spark, sf0001):
    plan = _plan(records.get_record(spark, sf0001))
    filter_at = plan.index("Filter (isnotnull(w#")
    assert plan.index("partial_max_by") < filter_at
    assert "= 100)" in plan[filter_at:filter_at + 80]


@pytest.mark.parametrize("module,name", [
    (sensor, "parse_readings"), (sensor, "reading_rejects"), (comments, "word_count_space"),
    (comments, "month_label_rejects"), (persons, "join_mixed_text"), (records, "record_writes"),
    (sensor, "station_daily_summary"),
])
def test_results_do_not_depend_on_ansi_mode(spark, sf0001, module, name):
    def rows():
        return sorted(repr(tuple(r)) for r in getattr(module, name)(spark, sf0001).collect())

    ansi = rows()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        legacy = rows()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert ansi == legacy
