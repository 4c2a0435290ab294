"""Grouping spelling variants: which frequent word a rarer one is a misspelling of.

Two words one edit apart differ little in how often they use each letter: the squared distance of their letter counts
is at most two. That distance is a matrix product, so NumPy compares thousands of words at once, in blocks of equal
or adjacent length. Only pairs within the distance are then checked letter by letter.

One edit leaves either the first two or the last two letters of a word alone. So a word meets only those it shares
either with, which divides the work by the number of such beginnings. A block holds a bounded number of words; larger
groups become several blocks, and every pair of blocks is a row of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.tables import stored, texts_in_python

# Latin letters, with those of the Latin-1 range from À to ÿ.
RUN = r"[A-Za-zÀ-ÿ]+"
# Distinct words a task counts before it passes them on.
HELD_WORDS = 400_000
# Letters of the words in a block, and numbers in one matrix product.
BLOCK_LETTERS = 1 << 16
PRODUCT = 1 << 22
END = 2


def _count(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    runs = regex.compile(RUN.replace("+", f"{{{min_length},}}+"))

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in batch.column(0).to_pylist():
            # Only A-Z have lower-case forms among the bytes.
            counts.update(runs.findall(text.encode().lower().decode()))
            if len(counts) > HELD_WORDS:
                yield out()
                counts.clear()
    yield out()


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: runs of letters in the whole ``text`` of ``docs``, with A-Z lower-cased; null has none."""
    counted = texts_in_python(docs.filter("text IS NOT NULL")).select("text").mapInArrow(partial(_count, min_length=min_length), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _letters(words: list[str]) -> np.ndarray:
    """One row of code points for each of several words of one length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word uses each letter; letters that share their last five bits count as one.

    That never makes a distance larger, so no pair is missed.
    """
    counts = np.zeros((len(letters), 32), np.float32)
    for column in (letters & 31).T:
        counts[np.arange(len(letters)), column] += 1
    return counts


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``b`` are one replaced letter, or one letter more, away from the same rows of ``a``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    ahead, behind = a == b[:, :-1], a == b[:, 1:]
    equal_start = np.where(ahead.all(1), a.shape[1], ahead.argmin(1))
    equal_end = np.where(behind.all(1), a.shape[1], behind[:, ::-1].argmin(1))
    return equal_start + equal_end >= a.shape[1]


def near_pairs(a: list[str], b: list[str], same: bool, from_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs one edit apart, where the words of ``b`` are as long as those of ``a`` or one letter longer.

    ``same`` tells that both are one list, of which each pair counts once. ``from_end`` leaves out pairs that also share
    their first letters, which are found there.
    """
    one, other = _letters(a), _letters(b)
    left, right = _letter_counts(one), _letter_counts(other)
    ones = np.ones((len(a), 1), np.float32), np.ones((1, len(b)), np.float32)
    left = np.hstack([-2 * left, (left * left).sum(1, keepdims=True), ones[0]])
    right = np.vstack([right.T, ones[1], (right * right).sum(1)])
    found = []
    step = max(1, PRODUCT // len(b))
    for at in range(0, len(a), step):
        i, j = np.divmod(np.flatnonzero((left[at : at + step] @ right).ravel() <= 2), len(b))
        i += at
        keep = i < j if same else np.ones(len(i), bool)
        if from_end:
            keep &= (one[i, :END] != other[j, :END]).any(1)
        i, j = i[keep], j[keep]
        width = max(1, PRODUCT // one.shape[1])
        for k in range(0, len(i), width):
            near = _one_edit(one[i[k : k + width]], other[j[k : k + width]])
            found.append((i[k : k + width][near], j[k : k + width][near]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.empty(0, int),) * 2


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks: how many near words every word has in the other, and which of them is most frequent."""
    for batch in batches:
        for row in batch.to_pylist():
            i, j = near_pairs(row["words"], row["others"], row["same"], row["from_end"])
            if not len(i):
                continue
            words = np.array(row["words"] + ([] if row["same"] else row["others"]), object)
            counts = np.array(row["ns"] + ([] if row["same"] else row["other_ns"]))
            shift = 0 if row["same"] else len(row["words"])
            word, near = np.concatenate([i, j + shift]), np.concatenate([j + shift, i])
            rank = np.empty(len(words), np.int64)
            rank[np.argsort(words)] = np.arange(len(words))
            order = np.lexsort((rank[near], -counts[near], word))
            word, near = word[order], near[order]
            first = np.nonzero(np.append(True, word[1:] != word[:-1]))[0]
            yield pa.RecordBatch.from_pydict(
                {
                    "word": pa.array(words[word[first]], pa.string()),
                    "n_near": np.diff(np.append(first, len(word))),
                    "near": pa.array(words[near[first]], pa.string()),
                    "near_n": counts[near[first]],
                }
            )


def _near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: ``best`` holds minus the count and the name of the most frequent near word."""
    start, end = F.concat(F.lit("<"), F.left("word", F.lit(END))), F.concat(F.lit(">"), F.right("word", F.lit(END)))
    placed = words.select("word", "n", F.length("word").alias("length"), F.explode(F.array(start, end)).alias("share"))
    sizes = placed.groupBy("share", "length").agg(F.ceil(F.count(F.lit(1)) * F.col("length") / BLOCK_LETTERS).alias("parts"))
    blocks = stored(
        placed.join(sizes, ["share", "length"])
        .groupBy("share", "length", "parts", F.pmod(F.xxhash64("word"), "parts").alias("part"))
        .agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("ns")),
        "word-blocks",
    )
    # Each block asks for those of its own length that don't come before it, and for all that are one letter longer.
    longer = blocks.select("share", (F.col("length") - 1).alias("length"), F.col("parts").alias("other_parts")).distinct()
    own = blocks.select("share", "length", "part", "words", "ns", F.col("length").alias("other_length"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("other_part"))
    next_ones = blocks.join(longer, ["share", "length"]).select(
        "share", "length", "part", "words", "ns", (F.col("length") + 1).alias("other_length"), F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)).alias("other_part")
    )
    others = blocks.select(
        "share", F.col("length").alias("other_length"), F.col("part").alias("other_part"), F.col("words").alias("others"), F.col("ns").alias("other_ns")
    )
    pairs = own.unionByName(next_ones).join(others, ["share", "other_length", "other_part"]).select(
        "words", "ns", "others", "other_ns",
        ((F.col("length") == F.col("other_length")) & (F.col("part") == F.col("other_part"))).alias("same"),
        F.startswith("share", F.lit(">")).alias("from_end"),
    )
    found = pairs.mapInArrow(_compare, "word string, n_near bigint, near string, near_n bigint")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))


def group_spellings(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual form of every word, by the words one inserted, deleted or replaced letter away.

    ``words`` has each ``word`` (of five letters or more) once, with its count ``n``. A word's form is its most frequent
    near word, if that is at least ``ratio`` times as frequent; equally frequent ones go by code points. Following the
    forms to the last one gives the word's group.

    Returns ``word, form, root, n, n_near, form_n``; ``form`` and ``form_n`` are null for words that are usual themselves.
    """
    words = stored(words.select("word", "n"), "counted-words")
    usual = -F.col("best.minus_n") >= ratio * F.col("n")
    table = stored(
        words.join(_near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each round doubles how many forms a word has followed. Counts double with every form, so there are few rounds.
    roots = table.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = followed.drop("moved")
        if followed.filter("moved").isEmpty():
            break
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
