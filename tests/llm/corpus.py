"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random

import duckdb
import pyarrow as pa

from reelrank.llm.columns import WORD
from reelrank.llm.sql import load_query

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "bucket cluster copies count digest group kept key lost lot mass measures n_lines node "
    "offset part reason root row score shard size target text_hash weight words"
).split()

_SYLLABLES = "ba be di fo gu ka ke li mo nu pa re si to vu za".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words using the library's ``WORD`` pattern."""
    return re.findall(WORD, text or "")


def generate_text(seed: object, num_words: int, words_per_line: int = 12) -> str:
    """Generate deterministic text from synthetic words that rarely repeat."""
    rng = Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the text as a single line."""
    rng, words = Random(str(seed)), split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(rows: Sequence[tuple]) -> pa.Table:
    """Build a documents table from (id, text) tuples with optional language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    """Append a placeholder column for each name in ``CONFLICTING_COLUMNS``."""
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def make_edge_case_documents() -> pa.Table:
    """Build a corpus with nulls in all columns, empty and huge texts, and duplicate texts, rows and ids."""
    banner = "Subscribe to our made-up letter"
    rows = [
        (n, generate_text(n, 40 + 7 * n), "en", f"src{n % 3}") for n in range(10, 30)
    ]
    rows += [
        (1, None, None, None),
        (2, "", "en", ""),
        (3, " \t\r\n\x0b\x0c\n", "en", "Src"),
        (4, "one", None, "src0"),
        (
            5,
            f"{banner}\n{generate_text(5, 60)}\n  {banner.upper()}\r\n\nshort\n",
            "en",
            None,
        ),
        (6, f"{generate_text(6, 60)}\n\t{banner}\nshort\n{banner}", "en", "é"),
        (
            7,
            "ÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ\n😀 a\u00a0b \u2003 x\x00y \x1c\x85 漢字 <|> #",
            "zh",
            "😀",
        ),
        (8, "ÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ\néééééééééé", "fr", "\uffff"),
        (9, "buy now " * 80, "en", "src1"),
        (30, generate_text(30, 230_000), "en", "src1"),
        (31, "x" * 50_000, "en", "src2"),
        (32, generate_text(12, 124), "en", "src2"),
        (33, replace_words(generate_text(29, 243), 1, 2), "en", "src0"),
        (-(2**63), generate_text("least", 70), "en", "src0"),
        (2**63 - 1, generate_text("least", 70), "en", "src0"),
        (None, f"{banner}\n{generate_text('nameless', 70)}", "en", "src1"),
        (None, None, None, None),
        (20, generate_text("same id", 90), "en", "src2"),
    ]
    return make_documents([*rows, rows[0], rows[0], rows[25]])


def run_reference_sql(query_name: str, **tables: pa.Table) -> pa.Table:
    """Run one of the library's DuckDB reference queries against the given tables."""
    connection = duckdb.connect()
    for view_name, table in tables.items():
        connection.register(view_name, table)
    return connection.sql(load_query(query_name)).to_arrow_table()
