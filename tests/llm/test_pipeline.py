"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from cdcmart import scratch
from cdcmart.llm.fingerprints import with_fingerprints
from cdcmart.llm.queries import DOCUMENTS, deduplicated_lines, packed_pieces, source_mix
from cdcmart.sources.tables import read_table
from tests.llm.corpus import (
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_handles_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = [generate_text(rng, 200, ["aa", "bb"][i % 2]) for i in range(60)]
    clean_rows = [
        (i, text, ["aa", "bb"][i % 2], f"s{i % 3}") for i, text in enumerate(texts)
    ]
    unique_text = generate_text(rng, 80)
    injected_rows = [
        (60, "1234 5678", "aa", "s0"),
        (61, "ελληνικά γράμματα", None, "s0"),
        (62, texts[0], "aa", "s0"),
        (63, f"{unique_text}\n{texts[2]}", None, "s0"),
        (64, f"{texts[4]} edited", "aa", "s0"),
    ]
    data_dir = write_corpus(tmp_path, table(spark, clean_rows + injected_rows))
    docs = read_table(spark, data_dir, DOCUMENTS)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == list(DOCUMENTS.types.items())
        stage_outputs[name] = sorted(map(tuple, docs.collect()))

    for name, expected_ids in (("language_id", [62, 63, 64]), ("line_dedup", [63, 64])):
        assert [row[0] for row in stage_outputs[name][60:]] == expected_ids
    assert stage_outputs["near_dedup"] == [
        (*r, len(r[1])) for r in [*clean_rows, (63, unique_text, "aa", "s0")]
    ]
    assert set(stage_outputs["mixing"]) <= set(stage_outputs["near_dedup"])
    copies = Counter(row[0] for row in stage_outputs["mixing"])
    assert [{copies[i] for i in range(s, 60, 3)} for s in range(3)] == [
        {2},
        {1, 2},
        {0, 1},
    ]
    pieces = corpus_pipeline.run(spark, data_dir).where("start = 0").collect()
    assert Counter(piece.doc_id for piece in pieces) == copies


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name):
    result_df = STAGES[name](
        spark, with_conflicting_columns(table(spark, edge_case_rows())), ""
    )
    assert name == "packing" or result_df.columns == DOCUMENTS.columns
    copy_count = Counter(row.doc_id for row in result_df.collect())[0]
    assert copy_count in {"near_dedup": [1], "mixing": [3, 6]}.get(name, [3])
    assert STAGES[name](spark, table(spark, []), "").collect() == []


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mixing_line_dedup_and_fingerprints_use_no_python_udfs(
    spark, small_dir, monkeypatch
):
    plans, writer_cls = [], type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def parquet_spy(self, *args):
        plans.append(get_executed_plan(self._df))
        original_parquet(self, *args)

    monkeypatch.setattr(writer_cls, "parquet", parquet_spy)
    fingerprints_df = with_fingerprints(read_table(spark, small_dir, DOCUMENTS))
    result_dfs = [
        source_mix(spark, small_dir),
        deduplicated_lines(spark, small_dir),
        fingerprints_df,
    ]
    for plan in plans + [get_executed_plan(df) for df in result_dfs]:
        assert not re.search("Python|Arrow|Pandas|RDD|Cartesian", plan)


def test_packing_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_executed_plan(packed_pieces(spark, small_dir))
