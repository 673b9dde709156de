"""Jobs give UTC results whatever time zone the caller's session uses."""

import pytest

from riverbed.plans import analytics, exports, hl7, pages


@pytest.mark.parametrize(
    "job", [analytics.active_users, analytics.session_metrics, exports.csv_report_ingest, hl7.hl7_message_times, pages.report_rows]
)
def test_results_do_not_depend_on_session_zone(spark, sf, job):
    utc = sorted(map(tuple, job(spark, sf).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = sorted(map(tuple, job(spark, sf).collect()))
        assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
