"""Exact, line, substring and near deduplication against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from texts import LOWER, SCHEMA, SPACES, by_id

from linkweave.llm.exact_dedup import exact_duplicates
from linkweave.llm.line_dedup import drop_repeated_lines
from linkweave.llm.simhash_dedup import fuzzy_keys, golay_tables, links, near_duplicates, simhash
from linkweave.llm.substring_dedup import remove_repeated_strings, repeated_windows

LAST = float("inf")


@pytest.mark.parametrize("split_bytes", [4 << 20, 100])
def test_exact_duplicates(docs, rows, split_bytes):
    found = exact_duplicates(docs, split_bytes=split_bytes).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    wanted = [
        (doc_id, min((i for i in ids if i is not None), default=None), len(ids), hashlib.sha256(norm.encode()).hexdigest())
        for norm, ids in groups.items()
        for doc_id in ids
    ]
    assert by_id((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == by_id(wanted)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_exact_duplicates_spread_texts_with_one_opening(spark):
    rows = [(i, f"{'the same opening ' * 4}{i % 50}") for i in range(400)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found.collect()} == {(i, i % 50, 8) for i in range(400)}


@pytest.mark.parametrize(("min_docs", "ansi"), [(2, True), (2, False), (4, True)])
def test_repeated_lines(spark, docs, rows, min_docs, ansi):
    holders = defaultdict(set)
    place = lambda doc_id: float("inf") if doc_id is None else doc_id
    key = lambda line: line.strip(SPACES).translate(LOWER)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(place(doc_id))
    wanted = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < min_docs or place(doc_id) == min(holders[key(x)])]
        wanted.append((doc_id, len(lines), len(lines) - len(stay), "\n".join(stay)))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert by_id(drop_repeated_lines(docs, min_docs=min_docs).collect()) == by_id(wanted)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def brute_removal(rows, length):
    """Removed bytes of every distinct document, windows taken in order of document and start."""
    seen, result = set(), {}
    for doc_id, text in sorted({row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if (window := data[i : i + length]) in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        result[doc_id, text] = (doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    return result


@pytest.mark.parametrize("block", [1 << 21, 200])
def test_repeated_strings(spark, rows, block):
    rng = random.Random(2)
    base = "".join(rng.choice("abcd ") for _ in range(900))
    made = [(1000 + i, base[(s := rng.randrange(500)) : s + 300] + rng.choice(["", "!", "ü" * 60]) + base[: rng.randrange(300)]) for i in range(40)]
    made += [(2000, "ab" * 400), (2001, "z" * 500), (2002, "y" * 99), (2003, "y" * 100), (2004, "y" * 101)]
    texts = [row[:2] for row in rows if row[0] is not None] + made
    found = remove_repeated_strings(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3), block=block)
    wanted = brute_removal(texts, 100)
    assert by_id((*r[:4], bytes(r.kept)) for r in found.collect()) == by_id(wanted[row] for row in texts)


def test_repeated_strings_around_one_crowded_anchor(spark):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(160))
    around = lambda: "".join(rng.choice("xyz") for _ in range(rng.randrange(90)))
    texts = [(i, around() + passage[rng.randrange(40) : 160 - rng.randrange(40)] + around()) for i in range(300)]
    found = remove_repeated_strings(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3), block=100)
    wanted = brute_removal(texts, 100)
    assert by_id((*r[:4], bytes(r.kept)) for r in found.collect()) == by_id(wanted.values())


def test_repeated_windows_of_random_pieces():
    rng = random.Random(4)
    base = bytes(rng.choice(b"ab") for _ in range(300))
    pieces = [base[(s := rng.randrange(200)) : s + rng.randrange(100)] for _ in range(60)]
    seen, wanted = set(), []
    for piece in pieces:
        for i in range(len(piece) + 1):
            window = piece[i : i + 64]
            wanted.append(len(window) == 64 and window in seen)
            seen.add(window)
    assert repeated_windows(pieces, 64).tolist() == wanted


def test_fingerprints_within_three_bits_share_a_key():
    flips = [0, *(sum(1 << i for i in bits) for n in (1, 2, 3) for bits in combinations(range(64), n))]
    prints = np.array(flips, np.uint64).view(np.int64) ^ np.int64(0x1234_5678_9ABC_DEF0)
    row, key = fuzzy_keys(prints, golay_tables())
    shared = np.zeros(len(prints), bool)
    shared[row[np.isin(key, key[row == 0])]] = True
    assert shared.all()


def test_links_join_exactly_the_fingerprints_within_three_bits():
    flips = [sum(1 << bit for bit in bits) for n in (1, 2, 3) for bits in combinations(range(64), n)]
    far = [sum(1 << bit for bit in bits) for bits in combinations(range(58, 64), 4)] + [2**64 - (1 << 48)]
    for base in (0, 0x9E3779B97F4A7C15):
        for changes, joined in ((flips, True), (far, False)):
            pairs = np.array([(base, base ^ change) for change in changes], np.uint64).view(np.int64)
            a, _ = links(np.repeat(np.arange(len(pairs)), 2), pairs.ravel())
            # Every pair has the base in common, so each joined pair adds one link.
            assert len(a) == (len(pairs) if joined else 0)


def plain_simhash(text):
    words = (text or "").translate(LOWER).encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [8192, 3])
def test_near_duplicates(spark, docs, rows, block):
    prints = {text: plain_simhash(text) for _, text, *_ in rows}
    assert all(simhash(text) == value for text, value in prints.items())
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, j in combinations(range(len(rows)), 2):
            if group[i] != group[j] and (prints[rows[i][1]] ^ prints[rows[j][1]]).bit_count() <= 3:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    first = defaultdict(list)
    for row, g in zip(rows, group, strict=True):
        first[g] += [row[0]] * (row[0] is not None)
    wanted = [(row[0], f"{prints[row[1]]:016x}", min(first[g], default=None)) for row, g in zip(rows, group, strict=True)]
    found = near_duplicates(docs, block=block).select("doc_id", "fingerprint", "component_id")
    assert by_id(found.collect()) == by_id(wanted)


def test_empty_tables(nothing):
    for operator in (exact_duplicates, drop_repeated_lines, remove_repeated_strings, near_duplicates):
        assert operator(nothing).count() == 0
    assert nothing.schema.simpleString() == f"struct<{SCHEMA.replace(', ', ',').replace(' ', ':')}>"
