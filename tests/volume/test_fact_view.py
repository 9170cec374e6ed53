from cdcmart.plans.mart.stages import refresh_mart
from cdcmart.plans.mart.views import with_dimensions
from tests.volume.meter import (
    FACT_ROW_COUNT,
    count_fact_shuffle_passes,
    collect_shuffles,
)


def test_song_artist_and_genre_joins_share_one_fact_shuffle(spark, reloads_dir):
    facts = with_dimensions(refresh_mart(spark, reloads_dir, None))
    assert count_fact_shuffle_passes(collect_shuffles(facts)) == 2
    assert facts.count() == FACT_ROW_COUNT
