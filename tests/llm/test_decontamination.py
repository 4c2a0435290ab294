"""Benchmark overlap against a brute-force search of every window."""

from __future__ import annotations

import re
from collections import defaultdict

from texts import LOWER, by_id

from linkweave.llm.decontamination import benchmark_overlap


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_benchmark_overlap(spark, docs, rows):
    long = next(text for _, text, *_ in rows if text and len(text.split()) == 120)
    items = [(1, " ".join(long.split()[20:50])), (1, "a b c"), (2, "A, b; c!"), (10, "c"), (3, None), (4, "?!"), (None, "ihrem dach")]
    items += [(5, " ".join(long.split()[:13])), (6, " ".join(long.split()[1:13]) + " never"), (7, "x " * 20), (2, "A, b; c!")]
    windows = defaultdict(set)
    for item, text in items:
        listed, span = words(text), min(13, len(words(text)))
        for i in range(len(listed) - span + 1 if span else 0):
            windows[tuple(listed[i : i + span])].add(str(item) if item is not None else "null")
    wanted = []
    for doc_id, text, *_ in rows:
        listed, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(listed) - len(window) + 1):
                if tuple(listed[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        wanted.append((doc_id, len(listed), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = benchmark_overlap(docs, benchmark).select("doc_id", "n_words", "n_hit", "items")
    assert by_id(found.collect()) == by_id(wanted)
    assert any(row[2] for row in wanted)


def test_without_items_or_documents(spark, docs, nothing, rows):
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert {row.n_hit for row in benchmark_overlap(docs, empty).collect()} == {0}
    assert benchmark_overlap(nothing, empty).count() == 0
