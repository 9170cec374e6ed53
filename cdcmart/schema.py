"""The data model: four sources, their history, five normalised tables and the star schema."""

from __future__ import annotations

from dataclasses import dataclass

# Every dimension has an unknown member ("ND" means "not determined").
UNKNOWN_ID = -1
UNKNOWN_CODE = "ND"

MAX_TEXT_LENGTH = 255
LOAD_USER = "System"

# Positional column names for tables that combine rows from multiple sources.
FIELDS = ("field_1", "field_2", "field_3", "field_4", "field_5", "field_6")


def text_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} string" for column in columns)


@dataclass(frozen=True)
class Table:
    """A table's name, columns and constraints.

    `key` identifies a row in upserts. `id_column` is a surrogate key that the warehouse assigns on
    first insert. `parents` pairs each foreign key column with the table it references. `sorted_by`
    is the sort column within each file, which enables data skipping for filters on that column.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    id_column: str | None = None
    parents: tuple[tuple[str, Table], ...] = ()
    sorted_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        return [column for column in self.types if column not in self.key]


def _history_table(name: str, ddl: str) -> Table:
    """Define a history table with audit columns, keyed on all source columns."""
    key = tuple(Table(name, ddl).columns)
    return Table(name, f"{ddl}, insert_dt timestamp, insert_by string", key)


@dataclass(frozen=True)
class Source:
    """A source dataset: its string columns in file order and its target history table.

    `key` should be unique within one load. A malformed line in a `strict` source aborts the
    whole load; otherwise only that line is rejected.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    history: Table
    count_column: str | None = None
    strict: bool = True

    @property
    def delivered(self) -> Table:
        """The input table holding all loads, each a full reload identified by `load_ts`."""
        return Table(f"src_{self.name}", f"{text_ddl(self.columns)}, load_ts timestamp")

    @property
    def loaded(self) -> Table:
        """The table written by the loader, with each row's source file name and line number."""
        return Table(
            self.delivered.name,
            f"{self.delivered.ddl}, file_name string, line_no bigint",
        )


_SONG_COLUMNS = (
    "msd_track_id",
    "msd_artist_name",
    "msd_title",
    "mxm_track_id",
    "mxm_artist_name",
    "mxm_title",
)

STG_SONGS = _history_table("stg_songs", text_ddl(_SONG_COLUMNS))
STG_LYRICS = _history_table(
    "stg_lyrics", "track_id string, word string, word_count bigint"
)
STG_WORDS = _history_table("stg_words", "word_code string, word_name string")
STG_GENRES = _history_table("stg_genres", "track_id string, genre string")

SONGS = Source(
    "songs", _SONG_COLUMNS, ("msd_track_id", "mxm_track_id"), STG_SONGS, strict=False
)
LYRICS = Source(
    "lyrics",
    ("track_id", "word", "word_count"),
    ("track_id", "word"),
    STG_LYRICS,
    "word_count",
)
WORDS = Source("words", ("stemmed", "unstemmed"), ("stemmed",), STG_WORDS)
GENRES = Source("genres", ("track_id", "genre"), ("track_id", "genre"), STG_GENRES)
SOURCES = (SONGS, LYRICS, WORDS, GENRES)

T_WORDS = Table(
    "t_words",
    "word_id bigint, word_code string, word_name string",
    ("word_code",),
    "word_id",
)
T_ARTISTS = Table(
    "t_artists",
    "artist_id bigint, artist_code string, artist_name string",
    ("artist_code",),
    "artist_id",
)
T_GENRES = Table(
    "t_genres",
    "genre_id bigint, genre_code string, genre_name string",
    ("genre_code",),
    "genre_id",
)
T_SONGS = Table(
    "t_songs",
    "song_id bigint, song_code string, song_title string, artist_id bigint, genre_id bigint",
    ("song_code",),
    "song_id",
    parents=(("artist_id", T_ARTISTS), ("genre_id", T_GENRES)),
)
T_LYRICS = Table(
    "t_lyrics",
    "song_id bigint, word_id bigint, word_count bigint, first_batch bigint",
    ("song_id", "word_id"),
    parents=(("song_id", T_SONGS), ("word_id", T_WORDS)),
    sorted_by="song_id",
)

DIM_SONGS = Table(
    "dim_songs", "song_id bigint, song_code string, song_title string", ("song_id",)
)
DIM_WORDS = Table("dim_words", T_WORDS.ddl, ("word_id",))
DIM_ARTISTS = Table("dim_artists", T_ARTISTS.ddl, ("artist_id",))
DIM_GENRES = Table("dim_genres", T_GENRES.ddl, ("genre_id",))

# A song has one artist and one genre, so the grain is one row per song and word.
FACT = Table(
    "fct_word_counts",
    "song_id bigint, word_id bigint, artist_id bigint, genre_id bigint, word_count bigint, "
    "first_batch bigint",
    ("song_id", "word_id"),
    parents=(
        ("song_id", DIM_SONGS),
        ("word_id", DIM_WORDS),
        ("artist_id", DIM_ARTISTS),
        ("genre_id", DIM_GENRES),
    ),
    sorted_by="song_id",
)

HISTORY_TABLES = (STG_SONGS, STG_LYRICS, STG_WORDS, STG_GENRES)
NORMALIZED_TABLES = (T_WORDS, T_ARTISTS, T_GENRES, T_SONGS, T_LYRICS)
DIMENSION_TABLES = (DIM_SONGS, DIM_GENRES, DIM_ARTISTS, DIM_WORDS)
STAR_TABLES = (*DIMENSION_TABLES, FACT)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension and how its members are derived from a source's history.

    `code_sql` is the SQL expression for the natural key; `spelling` is the source label column.
    """

    name: str
    source: Source
    code_sql: str
    spelling: str
    normalized: Table
    table: Table

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def code(self) -> str:
        return f"{self.name}_code"

    @property
    def label(self) -> str:
        return self.table.columns[-1]


SONG = Dimension("song", SONGS, "msd_track_id", "msd_title", T_SONGS, DIM_SONGS)
WORD = Dimension("word", WORDS, "word_code", "word_name", T_WORDS, DIM_WORDS)
ARTIST = Dimension(
    "artist", SONGS, "upper(msd_artist_name)", "msd_artist_name", T_ARTISTS, DIM_ARTISTS
)
GENRE = Dimension("genre", GENRES, "upper(genre)", "genre", T_GENRES, DIM_GENRES)

# Member dimensions consist of a code and a name and have no foreign keys.
MEMBER_DIMENSIONS = (WORD, ARTIST, GENRE)
DIMENSIONS = (SONG, *MEMBER_DIMENSIONS)
