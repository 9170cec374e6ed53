from cdcmart.plans.mart.stages import refresh_mart
from cdcmart.plans.reports.serving import dashboard_panels
from tests.volume.meter import count_fact_shuffle_passes, collect_shuffles


def test_panels_shuffle_aggregates_instead_of_fact_rows(spark, reloads_dir):
    panels = dashboard_panels(refresh_mart(spark, reloads_dir, None))
    assert count_fact_shuffle_passes(collect_shuffles(panels)) == 0
    assert panels.count() == 100 + 2
