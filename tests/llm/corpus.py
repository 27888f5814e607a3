"""Helpers for building small test corpora. All texts, addresses, numbers and keys are synthetic."""

import hashlib
import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba be do fu ga hi ko la me ni po ra se ti vo zu é ñu".split()

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    """row node root digest term terms count spans secrets slot shard keep grade ids tie
    _place _other_digest token_ids score payload sha1 a.b""".split()
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and long texts, unusual characters, and duplicate rows and ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, generate_text(903, 30_000)),
        (904, "x" * 70_000),
        (905, "ÉCOLE École\x00 nul\x1cbar baz \U0001f600 한글 İK's"),
        (906, generate_text(906, 40)),
        (906, generate_text(906, 40)),
        (907, generate_text(907, 40)),
        (907, generate_text(908, 40)),
        (None, generate_text(909, 40)),
        (None, None),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build a documents table from (id, text) rows, with null metadata and conflicting columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    return pa.table(
        columns
        | dict.fromkeys(CONFLICTING_COLUMNS, pa.array(["own"] * len(rows), pa.string()))
    )


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame(make_documents_table(rows))


def write_data_dir(data_dir: Path, rows: list[tuple], **tables: pa.Table) -> str:
    for name, table in {"documents": make_documents_table(rows), **tables}.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_sample_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
