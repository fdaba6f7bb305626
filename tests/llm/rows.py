"""Small made-up tables for the tests, odd rows included."""

from __future__ import annotations

import random

#: Columns whose names operators also use, after those of a documents table.
MORE = ["sequence_id", "score", "weight", "documents", "epochs", "spans", "block", "tokens", "place", "epoch"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in MORE)


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, ids=None, sources=None, langs=None):
    """A documents table, with more columns, each of which holds its own name."""
    rows = []
    for i, text in enumerate(texts):
        rows.append((ids[i] if ids else i, text, langs[i] if langs else None, sources[i] if sources else None, len(text or ""), *MORE))
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " ", "\n\n", "a", "é", "漢字 かな", "🙂" * 3, "x" * 5000, "tab\tand  two spaces", "NULL", "\x00"]
