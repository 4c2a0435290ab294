"""Small invented documents with the odd cases every corpus operator must stand."""

from __future__ import annotations

import random

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id bigint, text string, lang string, kept string, text_key string"

ENGLISH = "the ship of that old man was in the harbour when they came with nothing but the news of war and the".split()
GERMAN = "der alte mann war nicht mit dem schiff gekommen und die frau schrieb einen brief auf ihrem dach für".split()


def sentence(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Rows ``(doc_id, text, lang, kept, text_key)``; the last two columns clash with names the operators use.

    All texts are made up for the tests. There are nulls, empty texts, repeated rows, near copies, shared lines and a
    long text without spaces.
    """
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " ", "\n\n", "A  b\tc", "A b c", "a b c", "-- ** 12 --", "é" * 40, "x" * 30_000]
    long = sentence(rng, ENGLISH, 120)
    texts += [long, long, long.replace(" old ", " new ", 1), long.upper(), f"{long}\n{sentence(rng, ENGLISH, 30)}"]
    texts += [f"A shared first line.\n{sentence(rng, GERMAN, 60)}\n  a shared first LINE. " for _ in range(4)]
    texts += [sentence(rng, ENGLISH if i % 2 else GERMAN, rng.randrange(1, 90)) for i in range(30)]
    rows = [(i * 3, text, None if i % 7 == 0 else "en" if i % 2 else "de", "x", "y") for i, text in enumerate(texts)]
    return [*rows, rows[10], rows[10], rows[4], (None, "A b c", None, None, None), (None, None, "en", None, None)]


def by_id(rows) -> list:
    return sorted((tuple(row) for row in rows), key=lambda row: (row[0] is None, row[0] or 0, repr(row)))
