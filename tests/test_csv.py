"""Test the CSV dialect against a reference parser and with write/read round trips."""

from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, transform

from cdcmart.functions.csv_dialect import decode_field, split_line
from cdcmart.jobs import export_csv_roundtrip, export_resolved_word_counts
from cdcmart.schema import SONGS
from cdcmart.sources.csv_files import validate_landed_lines, read_csv, write_csv
from cdcmart.sources.tables import LANDED_LINES
from tests.compare import assert_rows, to_sorted_rows
from tests.samples import load_timestamp, make_song_row, write_tables


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def reference_parse_line(line: str) -> list[str | None] | None:
    fields, rest = [], line + ","
    while rest:
        rest = rest.lstrip(" ")
        if not rest.startswith('"'):
            text, rest = rest.split(",", 1)
            fields.append(None if text.rstrip(" ") in ("", "\\N") else text.rstrip(" "))
            continue
        value, rest = "", rest[1:]
        while rest and (rest[0] != '"' or rest.startswith('""')):
            width = 2 if rest[0] in '\\"' else 1
            value = value + rest[width - 1]
            rest = rest[width:]
        rest = rest[1:].lstrip(" ")
        if not rest.startswith(","):
            return None
        fields.append(value)
        rest = rest[1:]
    return fields


def test_parser_matches_reference_on_all_short_lines(spark):
    lines = enumerate_strings('N", \\', 7) + enumerate_strings('"\\\r\t ,', 4)
    parsed_df = spark.createDataFrame(lines, "string").select(
        "value", transform(split_line(col("value")), decode_field)
    )
    assert_rows(parsed_df, [(line, reference_parse_line(line)) for line in lines])


def test_validation_reports_first_applicable_reject_reason(spark):
    cases = {
        "a,b": None,
        f'a,"{"🎵" * 255}"': None,
        'a,"' + '""' * 255 + '"': None,
        "a," + " " * 300 + "b": None,
        "a," + "b" * 256: "too_long",
        'a,"' + '\\"x' * 200_000 + '"': "too_long",
        "a,b," + "c" * 256: "field_count",
        '"",' * 200_000: "field_count",
        "": "field_count",
        'a,b,"c': "quoting",
    }
    lines = [
        ("f", line_no, text, "words", load_timestamp(1))
        for line_no, text in enumerate(cases, 2)
    ]
    parsed_df = validate_landed_lines(spark.createDataFrame(lines, LANDED_LINES.ddl))
    assert_rows(parsed_df.select("line_no", "reason"), enumerate(cases.values(), 2))


def test_roundtrip_preserves_text_across_input_splits(spark, tmp_path, settings):
    values = [None, "left", "﻿", "\0", "🎵", *enumerate_strings('N", \\\r\n', 4)]
    rows = [
        *zip(values, reversed(values)),
        ("left", "right"),
        (None, None),
        (None, None),
    ]
    path = str(tmp_path / "out")
    assert write_csv(
        spark.createDataFrame(rows, "left string, right string"), path
    ) == len(rows)
    settings({"spark.sql.files.maxPartitionBytes": "509"})
    assert_rows(read_csv(spark, [path], ["left", "right"]).drop("file_path"), rows)


def test_read_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "part.csv").write_bytes(b'a,b\r\n"1"\r\n')
    with pytest.raises(PySparkException, match="malformed CSV record"):
        read_csv(spark, [str(tmp_path)], ["a", "b"]).collect()


def test_export_is_partitioned_by_load_and_overwritten_on_rerun(
    spark, small_dir, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    export_csv_roundtrip(spark, small_dir, warehouse_dir)
    songs = [
        make_song_row("T1", "Ann", "One", load_timestamp(1)),
        make_song_row("T2", "Bo", "Two", load_timestamp(2)),
    ]
    data_dir = write_tables(tmp_path / "data", src_songs=songs)
    assert_rows(export_csv_roundtrip(spark, data_dir, warehouse_dir), songs)
    files = (tmp_path / "warehouse/exports/songs").glob("*/[!.]*")
    headers = [(file.suffix, file.read_text().splitlines()[0]) for file in files]
    assert headers == [(".csv", ",".join(SONGS.columns))] * 2


@pytest.mark.parametrize(
    "condition, texts", [("id = 5", [b'n\r\n"5"\r\n']), ("id < 0", [b"n\r\n"])]
)
def test_empty_partitions_leave_no_headerless_files(spark, tmp_path, condition, texts):
    df = spark.range(8, numPartitions=4).filter(condition).selectExpr("string(id) AS n")
    write_csv(df, str(tmp_path / "out"))
    assert [file.read_bytes() for file in tmp_path.glob("out/[!.]*")] == texts


def test_extract_rerun_is_idempotent_for_external_readers(spark, small_dir, tmp_path):
    expected = to_sorted_rows(
        export_resolved_word_counts(spark, small_dir, str(tmp_path))
    )
    export_resolved_word_counts(spark, small_dir, str(tmp_path))
    assert_rows(pq.read_table(tmp_path / "exports/dashboard_extract"), expected)
