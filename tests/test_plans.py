"""Physical-plan properties that matter at scale."""

import contextlib
import io

import pytest

from barflow.plans import producer, warehouse
from tests.conftest import data_dir


def formatted_plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_on_the_bar_path(spark):
    for job in (warehouse.fact_upsert, warehouse.daily_bars, warehouse.star_join, producer.delayed_minute_feed,
                warehouse.moving_average_close):
        plan = formatted_plan(job(spark, data_dir("sf0.01")))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_date_range_reaches_the_frame_scan(spark):
    df = producer.quote_history_scan(spark, data_dir("sf0.01"), start_date="2023-03-21", end_date="2023-03-22")
    plan = formatted_plan(df)
    assert "PushedFilters: [IsNotNull(bar_start), GreaterThanOrEqual(bar_start" in plan


def test_feed_scan_reads_only_the_columns_it_needs(spark):
    plan = formatted_plan(warehouse.fact_upsert(spark, data_dir("sf0.01")))
    assert "msg_key" not in plan and "topic" not in plan


def test_small_dimensions_are_broadcast(spark):
    plan = formatted_plan(warehouse.star_join(spark, data_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin") >= 2


def test_feed_is_parsed_once_per_record(spark):
    plan = formatted_plan(warehouse.valid_records(spark, data_dir("sf0.01")))
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("job", [warehouse.moving_average_close, warehouse.price_spikes])
def test_bars_numbered_across_days_are_never_broadcast(spark, job):
    assert "BroadcastExchange" not in formatted_plan(job(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("job", [warehouse.forward_filled_minutes, warehouse.intraday_volume_profile,
                                 warehouse.bar_gaps])
def test_session_filter_reads_the_decoded_bar_time(spark, job):
    plan = formatted_plan(job(spark, data_dir("sf0.01")))
    assert plan.count("ReadSchema") == 1
    assert not any("regexp_replace" in line for line in plan.splitlines() if line.startswith("Condition"))
