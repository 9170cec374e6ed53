"""Test tokenization, packing and separator scanning against the tokenizer and brute force."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from cdcmart.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from cdcmart.llm.queries import packed_pieces
from cdcmart.llm.token_files import END_OF_TEXT, scan_token_counts, write_token_files
from cdcmart.llm.tokenizing import Encoder, vocabulary_path
from tests.compare import assert_rows, to_sorted_rows, select
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

# Text fragments that combine to cover every type of tokenizer boundary.
FRAGMENTS = [*" \n\t\x1f\x85\xa0  　\0'.1aé中🎵", "  ", "'s", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(vocabulary_path()).with_name(request.param).read_text()
    return Encoder(tokenizer_json, 4, special_as_text=False), Tokenizer.from_str(
        tokenizer_json
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6)
)
def test_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array(texts, pa.string()), end_id=1).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        [*encode_token_ids(tokenizer, text), 1] for text in texts
    ]


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels: dict) -> int:
        return sum(
            n * n for n in Counter(f for f in fill_levels.values() if f < 20).values()
        )

    rng = random.Random(1)
    packer = SumOfSquaresPacker(20)
    fill_levels = {}
    for length in rng.choices(range(1, 21), k=400):
        candidates = [
            fill_levels | {s: fill + length}
            for s, fill in fill_levels.items()
            if fill + length <= 20
        ]
        min_cost = min(
            map(sum_of_squares, [*candidates, fill_levels | {"new": length}])
        )
        sequence_id, offset = packer.place(length)
        assert offset == fill_levels.get(sequence_id, 0) <= 20 - length
        fill_levels[sequence_id] = offset + length
        assert sum_of_squares(fill_levels) == min_cost


def assert_contiguous_packing(pieces: list, capacity: int) -> Counter:
    fill_levels = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fill_levels[piece.sequence_id] and piece.length > 0
        fill_levels[piece.sequence_id] += piece.length
    assert max(fill_levels.values()) <= capacity
    return fill_levels


def test_job_packs_every_token_once_with_low_padding(spark, medium_dir, tokenizer):
    texts = select(medium_dir, "SELECT doc_id, text FROM documents")
    tokens_by_doc = {
        i: np.array([*encode_token_ids(tokenizer, text), 1], "<u4") for i, text in texts
    }
    pieces = packed_pieces(spark, medium_dir).orderBy("start").collect()
    packed_counts = Counter()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        i: len(token_ids) for i, token_ids in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 2048 * len(
        assert_contiguous_packing(pieces, 2048)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 1200) | st.integers(490, 500), min_size=1),
    st.integers(0, 3000),
)
def test_padding_is_bounded_for_any_lengths(lengths, max_lookahead):
    packer = SumOfSquaresPacker(500)
    fill_levels = Counter()
    for i, n_tokens in enumerate(lengths):
        n_packed = 0
        lookahead_tokens = min(sum(lengths[i + 1 :]), max_lookahead)
        for start, length, sequence_id, offset in packer.place_document(
            n_tokens, lookahead_tokens
        ):
            assert (start, offset) == (
                n_packed,
                fill_levels[sequence_id],
            ) and 0 < length <= 500 - offset
            n_packed += length
            fill_levels[sequence_id] += length
        assert n_packed == n_tokens
    assert 500 * len(fill_levels) - sum(lengths) <= 5 * len(fill_levels) + 500


def test_documents_over_half_capacity_are_split_only_to_fill_gaps(spark):
    docs = create_documents_df(spark, [" a" * 54] * 1000).coalesce(1)
    pieces = pack_documents(docs, 1, capacity=100, lookahead=20).collect()
    assert len(assert_contiguous_packing(pieces, 100)) == 550
    assert sum(piece.length == piece.doc_tokens for piece in pieces) == 550


def test_packing_rarely_splits_documents_and_is_independent_of_batch_size(
    spark, settings
):
    rng = random.Random(4)
    docs = create_documents_df(spark, [" a" * rng.randrange(70) for _ in range(2000)])
    pieces = pack_documents(docs, 1, capacity=100, lookahead=30).collect()
    assert sum(piece.length == piece.doc_tokens for piece in pieces) > 0.97 * 2000
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert pack_documents(docs, 1, capacity=100, lookahead=30).collect() == pieces


def test_edge_case_rows_round_trip_through_padded_sequences(spark, tokenizer):
    packed_df = pack_documents(
        with_conflicting_columns(table(spark, edge_case_rows())), 7, capacity=300
    )
    pieces = packed_df.orderBy("start").collect()
    sequences = {}
    fill_levels = assert_contiguous_packing(pieces, 300)
    for sequence in assemble_sequences(
        packed_df, pad_id=70_000, capacity=300
    ).collect():
        sequences[sequence.sequence_id] = ids = np.frombuffer(
            sequence.ids, "<u4"
        ).tolist()
        padding = 0 if sequence.length.bit_count() == 1 else 300 - sequence.length
        assert ids[fill_levels[sequence.sequence_id] :] == [70_000] * padding
    reconstructed = {}
    for piece in pieces:
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        reconstructed.setdefault((piece.doc_id, piece.row_id), []).extend(ids)
    assert Counter(
        (doc_id, *ids) for (doc_id, _), ids in reconstructed.items()
    ) == Counter(
        (doc_id, *encode_token_ids(tokenizer, text), 7)
        for doc_id, text, *_ in edge_case_rows()
    )
    assert pack_documents(table(spark, []), 7).collect() == []


def test_packing_is_deterministic_when_task_retry_reorders_rows(spark):
    def reverse_on_retry(batches):
        arrow_table = pa.Table.from_batches(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")
        yield from arrow_table[::-1].to_batches()

    rng = random.Random(2)
    docs = create_documents_df(
        spark, [generate_text(rng, rng.randrange(60)) for _ in range(200)]
    )
    retried_df = pack_documents(
        docs.mapInArrow(reverse_on_retry, docs.schema), 1, capacity=64
    )
    assert_rows(retried_df, to_sorted_rows(pack_documents(docs, 1, capacity=64)))


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_writes_flat_token_files_and_counts_tokens_per_document(
    spark, tmp_path, id_bytes
):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|> b"] * 2
    tokenizer.encode_special_tokens = True
    docs = with_conflicting_columns(create_documents_df(spark, texts)).coalesce(1)
    path = tmp_path / "tokens"
    write_token_files(docs, str(path), id_bytes=id_bytes)
    (file,) = path.glob("part-*")
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    flat_ids = [token for ids in expected for token in (*ids, END_OF_TEXT)]
    assert np.fromfile(file, f"<u{id_bytes}").tolist() == flat_ids
    counts_df = scan_token_counts(
        spark, str(path), id_bytes=id_bytes, block_tokens=1000
    )
    assert_rows(counts_df.select("doc_no", "n_tokens"), enumerate(map(len, expected)))


@pytest.mark.parametrize("block_tokens", [1, 7, 10_000])
def test_scan_handles_documents_spanning_block_boundaries(
    spark, tmp_path, block_tokens
):
    # Consecutive IDs 256 and 0 contain the bytes of separator ID 1 at an unaligned offset.
    files = {
        "mixed": random.Random(3).choices([1, 256, 0, 9], [1, 3, 3, 3], k=300),
        "no separator 100%": [5] * 40,
        "separators": [1] * 9,
        "empty": [],
    }
    expected = []
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
        ends = [i for i, token in enumerate(ids) if token == 1]
        ends += [len(ids)] if ids and ids[-1] != 1 else []
        for doc_no, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
            expected.append(
                (name, doc_no, prev_end + 1, end - prev_end - 1, end < len(ids))
            )
    result_df = scan_token_counts(
        spark, str(tmp_path), separator=1, block_tokens=block_tokens
    )
    assert sorted(
        (Path(file).name, *rest) for file, *rest in result_df.collect()
    ) == sorted(expected)


def test_writes_and_scans_token_files_on_hadoop_viewfs(spark, tmp_path):
    viewfs_session = spark.newSession()
    viewfs_session.conf.set("fs.viewfs.mounttable.tokens.link./data", tmp_path.as_uri())
    write_token_files(
        create_documents_df(viewfs_session, ["a b c", None, "a b c d e"]),
        "viewfs://tokens/data/out",
    )
    result_df = scan_token_counts(
        viewfs_session, "viewfs://tokens/data/out", block_tokens=2
    )
    assert_rows(result_df.select("n_tokens"), [(3,), (0,), (5,)])


def test_scan_handles_empty_input_and_rejects_truncated_file(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path / "tokens"))
    assert scan_token_counts(spark, str(tmp_path / "tokens")).collect() == []
    (tmp_path / "torn").write_bytes(b"abc")
    with pytest.raises(Exception, match="in the middle of an id"):
        scan_token_counts(spark, str(tmp_path))
