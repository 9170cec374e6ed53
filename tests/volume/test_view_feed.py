from cdcmart import jobs
from tests.volume.meter import FACT_ROW_COUNT, collect_shuffles


def test_versions_and_validity_periods_share_one_shuffle(spark, reloads_dir):
    feed = jobs.lyrics_view_change_feed(spark, reloads_dir)
    # The other two shuffles come from the joins with words and songs.
    assert (
        len(
            [
                shuffle
                for shuffle in collect_shuffles(feed)
                if shuffle.rows >= FACT_ROW_COUNT
            ]
        )
        == 3
    )
    assert feed.count() == FACT_ROW_COUNT
