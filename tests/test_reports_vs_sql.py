"""Each report equals its reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from gridlens.plans import device_health as H
from gridlens.plans import outage_reports as R
from gridlens.plans import ping_reports as PR

CASES = [
    (R.normalize_events, R.NORMALIZE_EVENTS_SQL),
    (R.distinct_events, R.DISTINCT_EVENTS_SQL),
    (R.boundary_events, R.BOUNDARY_EVENTS_SQL),
    (R.pair_events, R.PAIR_EVENTS_SQL),
    (R.pair_events_unmatched, R.PAIR_EVENTS_UNMATCHED_SQL),
    (R.outage_report, R.OUTAGE_REPORT_SQL),
    (R.downtime_by_device, R.DOWNTIME_BY_DEVICE_SQL),
    (R.top_downtime_devices, R.TOP_DOWNTIME_DEVICES_SQL),
    (R.downtime_by_region, R.DOWNTIME_BY_REGION_SQL),
    (R.outage_extent, R.OUTAGE_EXTENT_SQL),
    (R.daily_region_downtime, R.DAILY_REGION_DOWNTIME_SQL),
    (R.outage_preview, R.OUTAGE_PREVIEW_SQL),
    (R.outage_report_written, R.OUTAGE_REPORT_WRITTEN_SQL),
    (R.debounce_events, R.DEBOUNCE_EVENTS_SQL),
    (R.outage_report_debounced, R.OUTAGE_REPORT_DEBOUNCED_SQL),
    (PR.normalize_pings, PR.NORMALIZE_PINGS_SQL),
    (PR.flagged_pings, PR.FLAGGED_PINGS_SQL),
    (PR.ping_gap_report, PR.PING_GAP_REPORT_SQL),
    (PR.gap_hours_by_device, PR.GAP_HOURS_BY_DEVICE_SQL),
    (PR.ping_gaps_offset, PR.PING_GAPS_OFFSET_SQL),
    (R.peak_devices_out, R.PEAK_DEVICES_OUT_SQL),
    (R.reliability_indices, R.RELIABILITY_INDICES_SQL),
    (H.outage_silence_check, H.OUTAGE_SILENCE_CHECK_SQL),
    (H.device_health, H.DEVICE_HEALTH_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same_rows(rows_of_spark(query(spark, d)), rows_of_duck(duck(d), sql))
