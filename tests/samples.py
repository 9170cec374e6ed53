"""Input tables for the tests. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import io
import random
import zipfile
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from cdcmart.schema import SOURCES
from cdcmart.sources import tables

TABLES = (
    *[source.delivered for source in SOURCES],
    tables.LANDED_LINES,
    tables.SOURCE_FILES,
    tables.DAILY_DOWNLOADS,
    tables.SOURCE_CATALOG,
    tables.LOG_EVENTS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

TRACKS = [*[f"T{i:02d}" for i in range(30)], "t01", "T01 ", "", "ND"]
STEMS = [
    *[f"w{i}" for i in range(12)],
    "W1",
    "",
    "ND",
    "null",
    "007",
    "é",
    "\U0001f3b5",
    "￮",
]
SPELLINGS = ["friend", "Friend", "ENEMY", "enemy ", "", "a", "b", "ND", "ж"]
ARTISTS = ["Ann", "ANN", "ann ", "Bo", "Nd", "", "Straße", "STRASSE", "Éa", "éa", "Юля"]
GENRES = ["Rock", "rock", "Rock ", "Pop", "POP", "Folk", "nd", ""]
TITLES = ["One", "Two", "", 'a, "b"', "\\N", " pad ", "back\\", "x" * 255]
COUNTS = ["1", "1", "2", "3", "03", "+3", "5", "0", "-1", "3000000000"]
BAD_COUNTS = ["", " 3", "3\n", "1.0", "1,204", "n/a", "9" * 19, "٣", "+", ":"]


def load_timestamp(number: int) -> datetime:
    return datetime(2025, 3, 2, 12, 1, tzinfo=UTC) + timedelta(days=number)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def make_song_row(
    track: str, artist: str, title: str, load_ts: datetime, entry_id: str | None = None
) -> tuple:
    return (track, artist, title, entry_id or f"m{track}", artist, title, load_ts)


def write_tables(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Append one Parquet file to each given table and create any other missing tables as empty."""
    for table in TABLES:
        table_dir = data_dir / f"{table.name}.parquet"
        if table.name in rows_by_table or not table_dir.exists():
            schema = pa.schema(
                {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
            )
            records = [
                dict(zip(schema.names, row))
                for row in rows_by_table.get(table.name, [])
            ]
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(records, schema), table_dir / f"{uuid4()}.parquet"
            )
    return str(data_dir)


def make_zip_archive(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _generate_full_reloads(
    rng: random.Random,
    row_factory: Callable[[], tuple],
    new_rows_per_load: int,
    days: list[int],
) -> list:
    """Generate full snapshots with inserts, duplicates, deletes and reinserts. Day 3 repeats day 2."""
    pool, snapshot, rows = [], [], []
    for day in days:
        if day != 3:
            new_rows = [row_factory() for _ in range(new_rows_per_load)]
            pool += [
                tuple(None if rng.random() < 0.02 else v for v in row)
                for row in new_rows
            ]
            snapshot = [row for row in pool if rng.random() < 0.8] + rng.sample(pool, 3)
        rows += [(*row, load_timestamp(day)) for row in snapshot]
    rng.shuffle(rows)
    return rows


def format_csv_line(
    values: Sequence[str | None], escaped_quote: str = '""', null_value: str = ""
) -> str:
    def format_field(value: str | None) -> str:
        if value is None:
            return null_value
        escaped = value.replace("\\", "\\\\").replace('"', escaped_quote)
        return f" {value}" if value.isalnum() else f'"{escaped.strip(chr(10))}" '

    return ",".join(map(format_field, values))


def _make_landed_lines(rng: random.Random, sources: dict[str, list]) -> list[tuple]:
    csv_dialects = [('""', ""), ('""', " "), ('\\"', "\\N")]
    malformed_song_lines = [
        "",
        "a,b",
        'a,b,"c,d,e,f',
        'a,b,"c"d,e,f,g',
        "a,b,c,d,e," + "é" * 256,
    ]
    lines = [
        ("stray.txt", 1, "notes", "notes", load_timestamp(6)),
        ("stray.txt", 2, '"', "notes", load_timestamp(6)),
    ]
    for source in SOURCES:
        for day in range(1, 6):
            rows = [
                row[:-1]
                for row in sources[source.delivered.name]
                if row[-1] == load_timestamp(day)
            ]
            csv_lines = [
                format_csv_line(row, *rng.choice(csv_dialects))
                for row in [source.columns, *rows]
            ]
            csv_lines += malformed_song_lines if source.name == "songs" else []
            csv_lines += ["T01,w1"] if (source.name, day) == ("lyrics", 4) else []
            file_name = f"day{day}/{source.name}.csv"
            lines += [
                (file_name, i, text, source.name, load_timestamp(day))
                for i, text in enumerate(csv_lines, 1)
            ]
    rng.shuffle(lines)
    return lines


def _make_downloads() -> list[tuple]:
    lyrics = b'\n\ntrack,word,count\nT1,NA,007\r\nT1,w1,2\n\r\n"T,2",x,1\nT3\n,,\nT4,a\rb, 1 \r'
    archive = make_zip_archive(
        {"genres.tsv": b"#1\n\nT1\tRock\nT2\tPop\textra\nT1\tRock"}
    )
    files = [
        ("lyrics", None, lyrics),
        ("lyrics", "text/plain", b""),
        ("lyrics", "text/plain", b"header\nT1,\xff,1\n"),
        ("lyrics", "text/plain", b"header\nT1,\xed\xa0\x80,1\n"),
        ("genres", "application/zip", archive),
        ("genres", "application/octet-stream", archive),
        ("genres", "application/zip", archive[:-9]),
        ("genres", "application/zip", archive[:45] + b"\0\0\0" + archive[48:]),
        ("genres", "application/zip", make_zip_archive({"a": b"1", "b": b"2"})),
        ("genres", "application/zip", make_zip_archive({})),
        ("genres", "application/zip", make_zip_archive({"empty": b""})),
        ("genres", "application/zip", b""),
        ("genres", None, b"only the preamble"),
        ("words", None, "﻿é|.|É\nw1|.|friend\na|b|.|\\E\n|.||.|\n".encode()),
        (
            "songs",
            None,
            b'T1<SEP>Ann<SEP>a, "b"\\<SEP>1<SEP>\\N<SEP> t \nT2<SEP>' + b"x" * 300,
        ),
        ("Words", None, b"a|.|b"),
        ("tempo", "application/zip", b"{}"),
    ]
    return [
        (i, name, load_timestamp(1), content_type, payload)
        for i, (name, content_type, payload) in enumerate(files)
    ]


def _make_catalog() -> list[tuple]:
    url = "https://example.invalid/"
    return [
        (7, "genres", url, "csv", ";", 0, None, ["track_id", "genre", "votes"]),
        (1, "genres", url, "csv", "\t", 2, "None", ["track_id", "genre"]),
        (2, "words", url, "csv", "|.|", 0, None, ["stemmed", "unstemmed"]),
        (3, "lyrics", url, "csv", ",", 1, "0", ["track_id", "word", "word_count"]),
        (4, "tempo", url, "json", ",", 0, None, ["bpm"]),
        (5, "tempo", url, "csv", ",", 0, None, ["bpm"]),
        (6, "songs", url, "csv", "<SEP>", 0, None, list(SOURCES[0].columns)),
        (8, "../moods", url, "csv", "|", 1, None, ["track_id", "mood"]),
    ]


def _make_log_events(rng: random.Random) -> list[tuple]:
    messages = [
        "Started",
        "started",
        "Procedure completed successfully",
        "Rows affected for t_words: 12",
        "Rows deleted for FCT: 007",
        "Rows inserted for FCT: 1\n",
        "Rows affected for FCT: " + "9" * 16,
        "SQLCODE 1, SQLERRM x, SQLSTATE 22018",
        "SQLCODE 2, SQLERRM y, SQLSTATE 0A000",
        "SQLSTATE 00000\n",
        None,
    ]
    events = [
        (
            rng.randrange(60),
            load_timestamp(1)
            + timedelta(microseconds=rng.randrange(40 * 3600 * 10**6)),
            rng.choice(["site_a", "Site_b"]),
            rng.choice(["normalize", "load"]),
            rng.choice(["INFO", "INFO", "INFO", "ERROR"]),
            rng.choice(messages),
        )
        for _ in range(200)
    ]
    return events + rng.sample(events, 60)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate small low-cardinality tables so ties, reverts and late-arriving keys are common."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_lyric_row() -> tuple:
        return (
            choice(TRACKS),
            choice(STEMS),
            choice(BAD_COUNTS if rng.random() < 0.08 else COUNTS),
        )

    def random_song_row() -> tuple:
        return (
            choice(TRACKS),
            choice(ARTISTS),
            choice(TITLES),
            choice(TRACKS),
            choice(ARTISTS + TRACKS),
            "t",
        )

    sources = {
        "src_lyrics": _generate_full_reloads(
            rng, random_lyric_row, 250, [1, 2, 3, 4, 5]
        ),
        "src_songs": _generate_full_reloads(rng, random_song_row, 22, [1, 2, 3, 5]),
        "src_words": _generate_full_reloads(
            rng, lambda: (choice(STEMS), choice(SPELLINGS)), 16, [1, 2, 3, 5]
        ),
        "src_genres": _generate_full_reloads(
            rng, lambda: (choice(TRACKS), choice(GENRES)), 10, [0, 2, 3, 5]
        ),
    }
    for track, artist, n_words in (
        ("C1", "Ann", 20),
        ("C2", "ANN", 20),
        ("C3", "Bo", 18),
    ):
        sources["src_songs"].append(
            make_song_row(track, artist, "Cover", load_timestamp(1))
        )
        sources["src_lyrics"] += [
            (track, stem, "1", load_timestamp(1)) for stem in STEMS[:n_words]
        ]
    return {
        **sources,
        "landed_lines": _make_landed_lines(rng, sources),
        "source_files": _make_downloads(),
        "source_catalog": _make_catalog(),
        "log_events": _make_log_events(rng),
    }
