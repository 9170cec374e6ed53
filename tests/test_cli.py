"""End-to-end CLI tests, from input files to Parquet output."""

import json
from uuid import uuid4

import pytest

from cdcmart import cli, jobs
from cdcmart.sql_statements import load_job_sql
from cdcmart.storage.receipts import DeliveryChanged
from tests.compare import assert_matches_sql, assert_rows
from tests.samples import make_zip_archive

SONG_COLUMNS = ["track", "artist", "title", "entry", "entry_artist", "entry_title"]
VIEW_ROW = ("T1", "friend", "ANN", "FOLK", "One, two", "friends", "Ann", "Folk", 3)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda local_cores: spark)

    def run_command(*args):
        output_dir = str(tmp_path / uuid4().hex)
        cli.main([*map(str, args), "--output", output_dir])
        return spark.read.parquet(output_dir)

    return run_command


def write_files(base_dir, contents: dict[str, bytes]):
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return base_dir


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())


def test_job_runs_by_name(run, small_dir):
    result_df = run("log_daily_row_counts", small_dir)
    assert_matches_sql(result_df, small_dir, load_job_sql("log_daily_row_counts"))


def test_csv_command_handles_late_arriving_song(run, tmp_path):
    files = {
        "2025-03-03/lyrics-0.csv": b"track,word,count\r\nT1, friend ,3\r\n",
        "2025-03-03/words.csv": b"stem,word\nfriend,friends",
        "2025-03-04/songs-0.csv": b'header\nT1,Ann,"One, two",9,Ann,One\nbroken\n',
        "2025-03-04/genres.csv": b"track,genre\nT1,Folk\n",
    }
    landing = write_files(tmp_path / "landing", files)
    assert_rows(
        run("csv", landing, "--warehouse", tmp_path / "mart", "--late-keys"), [VIEW_ROW]
    )


def test_changed_delivery_requires_reload_to_reach_dashboards(run, tmp_path):
    files = {
        "2025-03-03/lyrics.csv": b"header\nT1,friend,9\n",
        "2025-03-03/words.csv": b"header\nfriend,friends\n",
        "2025-03-03/songs.csv": b'header\nT1,Ann,"One, two",9,Ann,One\n',
        "2025-03-03/genres.csv": b"header\nT1,Folk\n",
    }
    landing = write_files(tmp_path / "landing", files)
    mart = tmp_path / "mart"
    with pytest.raises(SystemExit, match="holds no mart"):
        run("dashboards", mart)
    run("csv", landing, "--warehouse", mart)
    write_files(landing, {"2025-03-03/lyrics.csv": b"header\nT1,friend,3\n"})
    with pytest.raises(DeliveryChanged, match="2025-03-03"):
        run("csv", landing, "--warehouse", mart)
    assert_rows(
        run("csv", landing, "--warehouse", mart, "--reload", "2025-03-03"), [VIEW_ROW]
    )

    paths_before = sorted(mart.rglob("*"))
    assert_rows(
        run("dashboards", mart, "--words", "Friends"),
        [
            ("avg_word", "FOLK", "friends", None, None, 3, 1, 1, 3.0, 3.0),
            ("top_words", None, "friend", "friends", 1, 3, 1, None, None, None),
        ],
    )
    assert sorted(mart.rglob("*")) == paths_before


def test_downloads_command_uses_json_catalog(run, tmp_path):
    fields = ("name", "format", "sep", "skiprows", "header", "column_names")
    entries = [
        ("genres", "csv", "\t", 1, "None", ["track", "genre"]),
        ("words", "csv", "<SEP>", 0, None, ["stem", "word"]),
        ("songs", "csv", "<SEP>", 0, None, SONG_COLUMNS),
        ("lyrics", "csv", ",", 0, 0, ["track", "word", "count"]),
    ]
    catalog = tmp_path / "catalog.json"
    catalog.write_text(
        json.dumps({"sources": [dict(zip(fields, entry)) for entry in entries]})
    )
    files = {
        "genres/tags.zip": make_zip_archive({"tags.tsv": b"# preamble\nT1\tFolk\n"}),
        "words/spellings.txt": b"friend<SEP>friends\n",
        "songs/matches": make_zip_archive(
            {"m.txt": b"T1<SEP>Ann<SEP>One, two<SEP>9<SEP>Ann<SEP>One"}
        ),
        "lyrics/counts.csv": b"track,word,count\nT1,friend,3\n",
    }
    downloads = write_files(tmp_path / "downloads", files)
    assert_rows(
        run("downloads", downloads, catalog, "--warehouse", tmp_path / "mart"),
        [VIEW_ROW],
    )
