"""Helpers for building small synthetic test corpora."""

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hashmark.session import create_small_dataframe

SYLLABLES = {
    "xx": "ka lo mi nu pe ra so tu".split(),
    "yy": "é bre gau zin wo quo fi däl".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\u00a0b\u2003c \x1c d\x85e",
    "\x00 naïve 日本語 🙂\n\n",
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block shard key count item id fingerprint words row value kept n_words loss weight digest a.b".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, length: int, lang: str = "xx") -> str:
    """Generate `length` words of one to five syllables. As in natural language, short words are the most frequent."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 2, 3, 5])))
        for _ in range(length)
    )


def perturb_text(rng: random.Random, text: str, edit_count: int) -> str:
    tokens = words(text)
    for _ in range(edit_count):
        tokens[rng.randrange(len(tokens))] = f"w{rng.randrange(10**9)}"
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark: SparkSession, texts: dict[int, str | None] | list[tuple], lang: str = "xx"
) -> DataFrame:
    """Build a randomly ordered DataFrame from (doc_id, text) or (doc_id, text, lang) rows, plus conflicting columns."""
    rows = [
        (*row, lang)[:3]
        for row in (texts.items() if isinstance(texts, dict) else texts)
    ]
    random.Random(0).shuffle(rows)
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    ).coalesce(2)


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def find_connected_components(
    ids, edges: set[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and the minimum ID in its connected component."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in ids}


def vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
