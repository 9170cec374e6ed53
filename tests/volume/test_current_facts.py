from cdcmart.plans.history.current import History
from tests.volume.meter import FACT_ROW_COUNT, collect_shuffles


def test_versions_and_latest_counts_share_one_shuffle(spark, reloads_dir):
    facts = History.from_sources(spark, reloads_dir).facts()
    # The other two shuffles come from the joins with words and songs.
    assert (
        len(
            [
                shuffle
                for shuffle in collect_shuffles(facts)
                if shuffle.rows >= FACT_ROW_COUNT
            ]
        )
        == 3
    )
    assert facts.count() == FACT_ROW_COUNT
