"""Tests for comparing earlier plan and forecast versions with later versions and actual sales."""

from shelfcast.plans.revisions import forecast_track_record, plan_revisions
from shelfcast.sources.tables import ALLOCATIONS
from tests.compare import to_sorted_tuples
from tests.made_up import day


def test_revisions_and_track_record_are_empty_without_published_outputs(spark, output):
    assert (
        plan_revisions(spark, output).collect()
        == forecast_track_record(spark, output).collect()
        == []
    )
