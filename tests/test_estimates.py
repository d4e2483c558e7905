"""Compare approximate and exact results on tables large enough to put sketches in estimation mode."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from mailwright import catalog
from mailwright.plans import estimates
from mailwright.reports.estimates import (
    estimate_audience_overlap,
    estimate_reach_between,
)
from mailwright.sources.store import read_snapshot
from tests.support import on, run_sql

SENDS_SQL = """
    FROM email_activity JOIN mail_issue USING (issue_id)
    WHERE uid IS NOT NULL AND send_date IS NOT NULL
"""
REACH_AGGREGATES = (
    "count(*), count(DISTINCT uid), count(DISTINCT uid) FILTER (clicked = 1)"
)


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_root, odd_dir):
    return str(data_root / "sf0.1") if request.param == "large" else odd_dir


def exact(data_dir, sql, num_key_columns):
    _, rows = run_sql(data_dir, catalog.expand_sql(sql))
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def assert_reach(result_df, expected):
    actual = {row[:-3]: row[-3:] for row in result_df.collect()}
    assert actual.keys() == expected.keys()
    for key, (sends, *distinct_counts) in expected.items():
        assert actual[key][0] == sends
        assert list(actual[key][1:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)


def assert_quantiles(result_df, values_by_group, quantiles, scale):
    actual = {(row[0], row[1]): row[2:] for row in result_df.collect()}
    assert actual.keys() == {
        (group, quantile) for (group,) in values_by_group for quantile in quantiles
    }
    for (group, quantile), (size, estimate) in actual.items():
        (values,), probability = values_by_group[group,], quantile / scale
        assert size == len(values)
        assert min(abs(estimate - value) for value in values) < 1e-7
        assert bisect_left(values, estimate - 1e-7) <= (probability + 0.005) * size + 1
        assert bisect_right(values, estimate + 1e-7) >= (probability - 0.005) * size - 1


def test_approx_reach_by_month_overall_and_for_date_range(spark, data_dir, tmp_path):
    monthly_sql = f"""
        SELECT mailing_family, date_trunc('month', send_date)::DATE AS send_month, {REACH_AGGREGATES} {SENDS_SQL}
        GROUP BY mailing_family, ROLLUP (send_month)
    """
    result_df = estimates.approx_mail_reach(spark, data_dir, output_dir=str(tmp_path))
    assert_reach(result_df, exact(data_dir, monthly_sql, 2))

    sketches_df = read_snapshot(spark, f"{tmp_path}/monthly_reach")
    date_range_sql = f"""
        SELECT mailing_family, {REACH_AGGREGATES} {SENDS_SQL} AND send_date BETWEEN '2025-03-01' AND '2025-05-31'
        GROUP BY ALL
    """
    assert_reach(
        estimate_reach_between(sketches_df, on("2025-03-01"), on("2025-05-01")),
        exact(data_dir, date_range_sql, 1),
    )


def test_approx_overlap_of_stored_audiences(spark, data_dir):
    sql = "SELECT sales_campaign_id, list(uid) FROM campaign_audience WHERE can_mail = 1 GROUP BY 1"
    audiences = {
        campaign: set(uids) for (campaign,), (uids,) in exact(data_dir, sql, 1).items()
    }
    pairs = estimates.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in pairs) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for row in pairs:
        a, b = audiences[row.campaign_a], audiences[row.campaign_b]
        tolerance = max(2, 0.05 * len(a | b))
        assert (row.members_a, row.members_b) == (len(a), len(b))
        assert (row.in_either, row.in_both) == pytest.approx(
            (len(a | b), len(a & b)), abs=tolerance
        )
        assert 0 <= row.in_both <= min(len(a), len(b))


def test_approx_overlap_of_audiences_exceeding_sketch_capacity(spark):
    first_df = spark.range(600_000).selectExpr("1L AS sales_campaign_id", "id AS uid")
    second_df = spark.range(400_000, 1_000_000).selectExpr("2L", "id")
    (row,) = estimate_audience_overlap(first_df.union(second_df)).collect()
    assert (row.in_either, row.in_both) == pytest.approx(
        (1_000_000, 200_000), abs=20_000
    )


def test_approx_score_cutoffs(spark, data_dir):
    sql = """
        SELECT run_ts, list(score ORDER BY score) FROM ${score_entries}
        WHERE run_ts IS NOT NULL AND score IS NOT NULL GROUP BY 1
    """
    result_df = estimates.approx_score_cutoffs(spark, data_dir)
    assert_quantiles(result_df, exact(data_dir, sql, 1), range(1, 10), 10)


def test_approx_credit_quantiles(spark, data_dir):
    sql = """
        SELECT treatment, list(credit::DOUBLE ORDER BY credit) FROM ${mailable_credit}
        WHERE campaign = 'HarborMay25' AND credit IS NOT NULL GROUP BY 1
    """
    result_df = estimates.approx_credit_quantiles(spark, data_dir)
    assert_quantiles(result_df, exact(data_dir, sql, 1), (25, 50, 75, 90, 99), 100)
