"""Test archive extraction, landing and file listing against pure Python reference results."""

import hashlib
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from cdcmart import jobs
from cdcmart.plans.ingest.landing import FAILED_FILES, FILE_CONTENTS, OVERFULL_LINES
from cdcmart.plans.ingest.listing import describe_files
from cdcmart.schema import LYRICS, SOURCES
from cdcmart.sources.archives import unpack
from cdcmart.sources.csv_files import read_csv
from cdcmart.sources.delimited import read_delimited
from cdcmart.sources.folders import read_landing_folder
from cdcmart.sources.tables import SOURCE_CATALOG, SOURCE_FILES, read_table
from cdcmart.sql_statements import load_job_sql
from cdcmart.storage.warehouse import Warehouse
from tests.compare import assert_rows, to_sorted_rows, run_sql, select
from tests.samples import format_csv_line, load_timestamp, write_tables


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_unpack(content_type: str | None, payload: bytes) -> tuple:
    if content_type != "application/zip":
        return "plain", None, payload
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        if len(archive.namelist()) != 1:
            return "wrong_member_count", None, None
        return "unpacked", archive.namelist()[0], archive.read(archive.namelist()[0])
    except (zipfile.BadZipFile, zlib.error):
        return "unreadable", None, None


def reference_land_file(
    catalog_entry: tuple | None, content: bytes | None
) -> tuple[str, list, int]:
    """Return a file's status, landed lines as (line number, fields), and rejected line count."""
    if catalog_entry is None:
        return "unknown_source", [], 0
    file_format, sep, skiprows, header_row, columns = catalog_entry[3:]
    if file_format != "csv":
        return "unsupported_format", [], 0
    if content is None:
        return "bad_archive", [], 0
    try:
        raw_lines = re.split("\r?\n", content.decode())
    except UnicodeDecodeError:
        return "bad_encoding", [], 0
    lines = [
        (n, text.split(sep))
        for n, text in enumerate(raw_lines, 1)
        if n > skiprows and text
    ]
    lines = lines[1:] if header_row == "0" else lines
    landed = [
        (n, [f or None for f in row]) for n, row in lines if len(row) <= len(columns)
    ]
    return "landed", landed, len(lines) - len(landed)


def reference_land_downloads(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    catalog = {
        e[1]: e for e in sorted(select(data_dir, "FROM source_catalog"), reverse=True)
    }
    outcomes, records = [], []
    for file_id, source, _, *download in select(data_dir, "FROM source_files"):
        status, lines, rejected_count = reference_land_file(
            catalog.get(source), reference_unpack(*download)[2]
        )
        outcomes.append((file_id, source, status, len(lines), rejected_count))
        records += [
            (file_id, n, source, *(fields + [None] * 6)[:6]) for n, fields in lines
        ]
    return outcomes, records


@pytest.mark.parametrize("chunk_bytes", [13, 1 << 20])
def test_archives_are_unpacked_and_stored(spark, data_dir, tmp_path, chunk_bytes):
    files = {
        f[0]: reference_unpack(*f[3:]) for f in select(data_dir, "FROM source_files")
    }
    contents = {
        key: content for key, (_, _, content) in files.items() if content is not None
    }
    digests = {
        key: (len(c), hashlib.sha256(c).hexdigest()) for key, c in contents.items()
    }
    assert_rows(
        jobs.unpack_archives(spark, data_dir, str(tmp_path), chunk_bytes),
        [(key, *files[key][:2], *digests.get(key, (None, None))) for key in files],
    )
    stored_contents = defaultdict(bytes)
    for row in (
        Warehouse(spark, str(tmp_path))
        .read(FILE_CONTENTS)
        .orderBy("chunk_no")
        .collect()
    ):
        stored_contents[row.file_id] += row.chunk
        assert len(row.chunk) <= chunk_bytes
    assert stored_contents == contents


@pytest.mark.parametrize("chunk_bytes", [1, 2, 3, 11])
def test_lines_and_line_numbers_are_independent_of_chunk_size(
    spark, odd_dir, chunk_bytes
):
    tables = [
        read_table(spark, odd_dir, table) for table in (SOURCE_FILES, SOURCE_CATALOG)
    ]
    baseline_df = read_delimited(*tables)
    chunked_df = read_delimited(*tables, chunk_bytes)
    assert_rows(
        chunked_df.dropna(subset="line_no"),
        to_sorted_rows(baseline_df.dropna(subset="line_no")),
    )
    assert {(r.file_id, r.status) for r in chunked_df.collect()} == {
        (r.file_id, r.status) for r in baseline_df.collect()
    }


def test_unpacks_zip_member_larger_than_2gb(spark):
    buffer, block = io.BytesIO(), bytes(1 << 24)
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        with archive.open("large", "w", force_zip64=True) as member:
            for _ in range(129):
                member.write(block)
    download = (1, "lyrics", load_timestamp(1), "application/zip", buffer.getvalue())
    chunks_df = unpack(spark.createDataFrame([download], SOURCE_FILES.ddl))
    totals_df = chunks_df.groupBy("status", "content_bytes").agg(F.sum(length("chunk")))
    assert_rows(totals_df, [("unpacked", 129 << 24, 129 << 24)])


def test_file_outcomes_match_reference(spark, data_dir):
    assert_rows(
        jobs.landing_file_outcomes(spark, data_dir),
        reference_land_downloads(data_dir)[0],
    )


def test_landing_writes_csv_quarantines_failures_and_is_idempotent(
    spark, data_dir, tmp_path
):
    outcomes, records = reference_land_downloads(data_dir)
    jobs.land_sources(spark, data_dir, str(tmp_path))
    assert_rows(jobs.land_sources(spark, data_dir, str(tmp_path)), records)

    warehouse = Warehouse(spark, str(tmp_path))
    files = list(tmp_path.glob("exports/landing/*/[!.]*"))
    headers = {",".join(entry[-1]) for entry in select(data_dir, "FROM source_catalog")}
    assert len({file.parent for file in files}) == 5
    assert all(
        f.suffix == ".csv" and f.read_text().splitlines()[0] in headers for f in files
    )
    lyrics_df = read_csv(
        spark, [str(tmp_path / "exports/landing/lyrics")], LYRICS.columns
    )
    assert_rows(
        lyrics_df.drop("file_path"), [r[3:6] for r in records if r[2] == "lyrics"]
    )
    assert_rows(
        warehouse.read(FAILED_FILES), [o[:3] for o in outcomes if o[2] != "landed"]
    )
    assert warehouse.read(OVERFULL_LINES).dropna().count() == sum(
        o[4] for o in outcomes
    )
    warnings = warehouse.audit().filter("severity = 'WARN'").collect()
    warning_counts = Counter(row.message.split()[-1] for row in warnings)
    assert set(warning_counts) == {"repeated_name", "unsupported_format"}


def test_refresh_from_downloads_matches_refresh_from_landed_lines(
    spark, small_dir, tmp_path
):
    column_counts = {source.name: len(source.columns) for source in SOURCES}
    catalog = {
        e[1]: e for e in sorted(select(small_dir, "FROM source_catalog"), reverse=True)
    }
    latest_downloads_sql = """SELECT source_name, file_id, date_trunc('day', fetched_ts) AS fetched,
        content_type, payload FROM daily_downloads QUALIFY 1 = row_number() OVER (
        PARTITION BY source_name, file_name, fetched ORDER BY fetched_ts DESC, file_id DESC)"""
    lines = [
        (
            str(file_id),
            n + 1,
            format_csv_line((fields + [None] * 6)[: column_counts[source]]),
            source,
            fetch_date,
        )
        for source, file_id, fetch_date, *download in select(
            small_dir, latest_downloads_sql
        )
        for n, fields in reference_land_file(
            catalog.get(source), reference_unpack(*download)[2]
        )[1]
    ]
    reference_dir = write_tables(tmp_path, landed_lines=lines)
    expected = to_sorted_rows(
        run_sql(reference_dir, load_job_sql("refresh_all_tables"))
    )
    assert expected
    assert_rows(jobs.refresh_from_downloads(spark, small_dir), expected)


def test_download_backfill_matches_daily_incremental_runs(spark, tmp_path):
    catalog = [
        (i, s.name, "", "csv", ";", 0, None, list(s.columns))
        for i, s in enumerate(SOURCES)
    ]
    base_files = {"songs": "T;Ann;One;1;Ann;One", "words": "w;we", "genres": "T;Pop"}
    daily_files = [
        base_files | {"lyrics": "T;w;9"},
        base_files | {"lyrics": "T;w;3"},
        base_files | {"lyrics": "T;w;5", "genres": "T;" + "x" * 256},
    ]
    data_dir = write_tables(tmp_path / "data", source_catalog=catalog)
    warehouse_dir = str(tmp_path / "mart")
    for day, files in enumerate(daily_files):
        downloads = [
            (9 * day + i, name, load_timestamp(day), None, text.encode(), name)
            for i, (name, text) in enumerate(files.items())
        ]
        write_tables(tmp_path / "data", daily_downloads=downloads)
        result_df = jobs.refresh_from_downloads(spark, data_dir, warehouse_dir)
    expected = [("T", "w", "ANN", "POP", "One", "we", "Ann", "Pop", 3)]
    assert_rows(result_df, expected)
    assert_rows(jobs.refresh_from_downloads(spark, data_dir), expected)
    audit_df = (
        Warehouse(spark, warehouse_dir).audit().filter("table_name = 'landed_records'")
    )
    assert_rows(audit_df.filter("metric = 'inserted'").select("value"), [(4,)] * 3)


def test_file_listing_checksums_are_correct_across_input_splits(
    spark, tmp_path, settings
):
    (tmp_path / "2025-03-03").mkdir()
    contents = {
        "lyrics-00000.csv": "".join(f"é{i % 7}\n\n" for i in range(2000)).encode(),
        "words.csv": b"stemmed,unstemmed\n",
    }
    for name, content in contents.items():
        (tmp_path / "2025-03-03" / name).write_bytes(content)
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    listing_df = describe_files(
        read_landing_folder(spark, str(tmp_path)), block_lines=7
    )
    midnight = load_timestamp(1).replace(hour=0, minute=0)
    assert_rows(
        listing_df.drop("file_name"),
        [
            (
                source,
                midnight,
                content.count(b"\n"),
                len(content),
                hashlib.md5(content).hexdigest(),
            )
            for source, content in zip(["lyrics", "words"], contents.values())
        ],
    )
