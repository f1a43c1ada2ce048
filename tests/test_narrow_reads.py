"""Jobs that read a part of their table return what a full build returns, and reports worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotelake.functions.calendar import in_local_dates, local_date
from quotelake.operators import bars, board, dims
from quotelake.operators.series import volume_cap
from quotelake.operators.silver import silver_records
from quotelake.plans import jobs
from quotelake.sources.tables import load
from tests.conftest import data_root
from tests.test_plans import plan_of

AS_OF = jobs.WAREHOUSE_AS_OF


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return str(data_root() / request.param)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_newest_bars(spark, folder):
    whole = bars.ohlcv_bars(silver_records(load(spark, folder, "bronze_quotes"), AS_OF))
    assert rows(jobs.latest_bars(spark, folder)) == rows(bars.latest_bars(whole))
    cut = jobs.bar_history(spark, folder, days=3.00003)
    assert rows(cut) == rows(bars.bar_history(whole, AS_OF, 3.00003))
    quotes = board.intrabar_quotes_from_bronze(load(spark, folder, "bronze_quotes"), AS_OF, 2.003)
    assert sorted(rows(quotes)) == sorted(rows(board.intrabar_quotes(whole, AS_OF, 2.003)))


def test_layer_counts(spark, folder):
    bronze = load(spark, folder, "bronze_quotes")
    silver = silver_records(bronze, AS_OF)
    expected = {
        "bronze": bronze.count(),
        "silver": silver.count(),
        "dim_ticker": dims.merge_dim_ticker(load(spark, folder, "ticker_dim"), silver, AS_OF).count(),
        "fact": bars.ohlcv_bars(silver).count(),
    }
    assert dict(rows(jobs.layer_counts(spark, folder))) == expected


def test_time_ranges_reach_the_scan(spark, folder):
    for job in (jobs.bar_history, jobs.realtime_quotes_intrabar, jobs.market_summary_intrabar):
        assert "GreaterThanOrEqual(event_time," in plan_of(job(spark, folder))
    dated = load(spark, folder, "bronze_quotes").where(in_local_dates(F.col("event_time"), "2026-04-27", "2026-04-29"))
    assert "GreaterThanOrEqual(event_time," in plan_of(dated) and "LessThan(event_time," in plan_of(dated)
    plain = load(spark, folder, "bronze_quotes").where(local_date(F.col("event_time")).between("2026-04-27", "2026-04-29"))
    assert dated.count() == plain.count() > 0


def test_volume_cap(spark):
    """Eleven bars: the 99th percentile lies nine tenths of the way from the second largest to the largest."""
    volumes = [("AAA", v) for v in [*range(10, 110, 10), 10_000]] + [("BBB", None), ("BBB", 70)]
    got = {r.ticker: (r.bars, r.min_volume, round(r.max_volume, 6)) for r in volume_cap(spark.createDataFrame(volumes, "ticker string, volume bigint")).collect()}
    assert got == {"AAA": (11, 10, 10_000.0), "BBB": (2, 0, 70.0)}
