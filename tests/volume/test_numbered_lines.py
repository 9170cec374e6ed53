from cdcmart.plans.ingest.landing import LANDING_EXPORT, landed_csv_lines
from cdcmart.storage.warehouse import Warehouse
from tests.compare import assert_rows
from tests.volume.meter import (
    FACT_ROW_COUNT,
    count_fact_shuffle_passes,
    collect_shuffles,
)


def test_line_number_and_source_are_derived_without_shuffle_or_regex(spark, tmp_path):
    folder = tmp_path / "exports" / LANDING_EXPORT / "words"
    folder.mkdir(parents=True)
    (folder / "part-00000.csv").write_text(
        "".join(f"{n + 1}\n" for n in range(FACT_ROW_COUNT))
    )
    lines = landed_csv_lines(Warehouse(spark, str(tmp_path)), 0)
    expected = [("words", n + 1, str(n + 1)) for n in range(FACT_ROW_COUNT)]
    assert_rows(lines.select("source_name", "line_no", "line_text"), expected)
    assert count_fact_shuffle_passes(collect_shuffles(lines)) == 0
    assert "regexp" not in lines._jdf.queryExecution().optimizedPlan().toString()
