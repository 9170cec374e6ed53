"""Small test corpora. All texts, including the corrupted and abusive ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cdcmart.llm.queries import DOCUMENTS

# Maps each synthetic language to its function words and the syllables used to build other words.
LANGUAGES = {
    "aa": ("the of and to in".split(), "th er on an re he in ed nd st".split()),
    "bb": ("der die und zu von".split(), "sch ung ei ch ü keit ge au pf ö".split()),
    "cc": ("и в не на что".split(), "ст но то ен ов ра ко ли пр ть".split()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "12 34 !?",
    "\0 a\xa0b c\x1cd\x85e",
    "İstanbul ẞ 🎵🎵 é 中文字符",
    "one two three\n\n one two three \r\none two three\none two three",
    "x" * 70_000,
    "la " * 3000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_added _added_key key score size copies target kept anchors node hash place weight label id "
    "n_words component_id lang_pred removed_runs start length row_id shard a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    function_words, syllables = LANGUAGES[language]

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(function_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(num_words))


def table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (ID, text) tuples with optional language and source."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(padded_rows, DOCUMENTS.ddl).coalesce(2)


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def edge_case_rows() -> list[tuple]:
    """Return prose, edge-case texts, a very long text, null and duplicate IDs, and duplicate rows."""
    rng = random.Random(11)
    rows = [
        (i, generate_text(rng, 60, lang), lang, f"s{i % 2}")
        for i, lang in enumerate(["aa", "bb"] * 6)
    ]
    rows += [(100 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (200, "\n".join(generate_text(rng, 10) for _ in range(20_000)), "aa", "s0")
    ]
    rows += [
        (None, generate_text(rng, 60), "aa", "s1"),
        (1, generate_text(rng, 60), "aa", None),
    ]
    return [*rows, rows[0], rows[0], (None, None, None, None), (None, None, None, None)]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(folder, docs: DataFrame) -> str:
    docs.write.parquet(str(folder / "documents.parquet"))
    return str(folder)
