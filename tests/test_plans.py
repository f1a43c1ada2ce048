"""Physical plans keep their promises: no cross joins, no Python on executors for batch jobs,
map-side limits before shuffles, and scans that read only what they need."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from quotelake.plans import jobs
from quotelake.sources import envelopes
from quotelake.sources.tables import load

# Jobs whose plans are read without running them (those that write tables run eagerly).
READ_ONLY_JOBS = [
    "realtime_quotes",
    "realtime_quotes_tick",
    "realtime_quotes_intrabar",
    "price_board",
    "top_performers",
    "ranked_movers",
    "market_summary",
    "current_quote",
    "silver_records",
    "ohlcv_bars",
    "bar_history",
    "staging_bar_history",
    "recent_ticks",
    "moving_averages",
    "last_tick_change",
    "volume_cap",
    "ingest_health",
    "market_status",
    "quality_gates",
    "completeness",
    "duplicate_rate",
    "freshness_slo",
    "orphan_facts",
    "reconcile_layers",
    "merge_dim_ticker_rows",
    "scd2_dim_ticker_rows",
    "restrict_to_universe",
    "tickers_by_trend",
    "focus_tickers",
    "extract_increment",
    "sector_breadth",
    "daily_vwap_bars",
    "session_coverage",
    "outage_windows",
    "intraday_returns",
    "sector_rotation",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cross_joins_and_no_python(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan, f"{name}: {marker}"


def test_latest_rows_are_trimmed_before_the_shuffle(spark, sf0001):
    plan = plan_of(jobs.current_quote_tick(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    tick_plan = plan_of(jobs.recent_ticks(spark, sf0001))
    assert "WindowGroupLimit" in tick_plan and "Partial" in tick_plan


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    plan = plan_of(jobs.silver_records(spark, sf0001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("raw_payload" not in s and "kafka_offset" not in s for s in schemas)
    assert "IsNotNull(event_time)" in plan
    board = plan_of(jobs.realtime_quotes_tick(spark, sf0001))
    assert "GreaterThanOrEqual(time," in board


def test_the_board_scans_bronze_once(spark, sf0001):
    plan = plan_of(jobs.realtime_quotes(spark, sf0001))
    scan_nodes = [line for line in plan.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scan_nodes) == 1


def test_boards_read_only_the_last_bars(spark, sf0001):
    for job in (jobs.realtime_quotes, jobs.top_performers, jobs.ranked_movers, jobs.market_summary, jobs.sector_breadth):
        plan = plan_of(job(spark, sf0001))
        assert "newest_bars" in plan and "bronze_quotes" not in plan


def test_filters_on_decoded_fields_do_not_decode_again(spark, sf0001):
    rejected = envelopes.to_rejects(envelopes.classify(load(spark, sf0001, "quote_envelopes"), jobs.PROCESSING_AS_OF))
    for df in (envelopes.replay_payloads(load(spark, sf0001, "bronze_quotes")), rejected):
        conditions = re.findall(r"Condition ?: .*", plan_of(df))
        assert conditions and not re.search("json|variant", " ".join(conditions), re.IGNORECASE)
