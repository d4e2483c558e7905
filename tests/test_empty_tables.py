"""Tests that jobs with data-dependent logic handle empty input tables."""

from __future__ import annotations

import pytest

from mailwright import catalog

JOBS = catalog.discover_jobs()
# These jobs read other inputs, or return one row per table or campaign.
EXCLUDED_JOBS = {
    "audience_pool_load",
    "member_erasure",
    "source_freshness",
    "recent_campaigns",
}


@pytest.mark.parametrize("name", sorted(JOBS.keys() - EXCLUDED_JOBS))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
