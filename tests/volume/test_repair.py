from cdcmart.plans.mart.stages import refresh_mart
from cdcmart.plans.mart.upkeep import repair_mart
from tests.volume.meter import count_fact_shuffle_passes


def test_repair_looks_up_each_word_count_once(request, spark, reloads_dir):
    mart = refresh_mart(spark, reloads_dir, None)
    shuffles = request.getfixturevalue("write_shuffles")
    assert repair_mart(mart).count() == 0
    assert count_fact_shuffle_passes(shuffles) <= 4


def test_repair_shuffles_known_words_as_ids(request, spark, reloads_dir):
    mart = refresh_mart(spark, reloads_dir, None)
    shuffles = request.getfixturevalue("write_shuffles")
    assert repair_mart(mart).count() == 0
    assert count_fact_shuffle_passes(shuffles) <= 3
    assert (
        count_fact_shuffle_passes(
            shuffle for shuffle in shuffles if "word_id" not in shuffle.columns
        )
        == 0
    )
