"""Scoring texts with a hierarchical Pitman-Yor language model over pairs of words.

Every word is also a context, a restaurant of the Chinese restaurant process: its customers are the words seen after
it, and each of its tables sends one customer on to the parent that all contexts share. Gibbs sweeps sample the
seating, and predictive probabilities are averaged over the sweeps. All words never seen are one more dish of the parent.

Both the pairs and the words stay in distributed tables that grow with the corpus. A text's score is a sum over its
words, and a gain for each of its pairs that was seen in learning; one join on hashes finds both.

Most pairs are seen once, and each of these has a single table in every sweep. When a text that was learned from is scored,
its pairs that aren't stored must be such pairs. If all tasks hold the weights of both words, the gain follows from these.
So only those pairs seen once are stored that other texts ask for, or that have a word which tasks do not hold.

Nearly every pair of a corpus is seen once. So that Spark needn't handle a row for each, tasks exchange them in blocks, one
for each range of hashes, and count or look up a whole range at once. The number of ranges grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.tables import Tables, broadcast_if_small, texts_in_python

# Words and pairs whose weights every task holds; it only saves shuffling the frequent ones.
HELD_TERMS = 400_000
# Frequent words whose weights every task holds, from which it tells the gain of a pair seen once.
COMMON_WORDS = 300_000
# Tokens handled at once, and distinct words a task remembers before it starts afresh.
CHUNK = 1 << 19
MEMORY = 300_000
STRENGTH = 1.0
# Text behind one range of hashes, which a task handles as a whole, and the fewest ranges.
RANGE_BYTES = 16 << 20
LEAST_RANGES = 16


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


class WordIds(dict):
    """The 64-bit hash of every word asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = int.from_bytes(xxhash.xxh64_digest(word), "big", signed=True)
        return value


# The end of a text is a word of its own, and the context of the first word.
END = WordIds()[b""]


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each pair of word hashes; ``pair_key`` is the same for columns."""
    context = context.view(np.uint64)
    return (context << np.uint64(1) | context >> np.uint64(63)).view(np.int64) ^ word


def pair_key(context: str, word: str) -> Column:
    return F.shiftleft(context, 1).bitwiseOR(F.shiftrightunsigned(context, 63)).bitwiseXOR(F.col(word))


def _ranges(texts: DataFrame) -> int:
    """Into how many ranges the hashes of ``texts`` are cut."""
    return max(LEAST_RANGES, (texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0) // RANGE_BYTES)


def range_of(key: np.ndarray, ranges: int) -> np.ndarray:
    """The range that a hash is in, rising with the unsigned hash; ``range_column`` is the same for a column."""
    return ((key.view(np.uint64) >> np.uint64(34)) * np.uint64(ranges) >> np.uint64(30)).astype(np.int32)


def range_column(key: str, ranges: int) -> Column:
    return F.shiftright(F.shiftrightunsigned(key, 34) * F.lit(ranges).cast("bigint"), 30).cast("int")


def _blocks(key: np.ndarray, ranges: int, *columns: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Three ``columns`` cut into one block of bytes for each range of the ``key``, and the numbers of these ranges."""
    at = np.argsort(key.view(np.uint64))
    numbers, first = np.unique(range_of(key[at], ranges), return_index=True)
    return numbers, [part.tobytes() for part in np.split(np.stack(columns)[:, at], first[1:], axis=1)] if len(at) else []


def _unpacked(blocks: pa.ChunkedArray) -> np.ndarray:
    """The three columns of all ``blocks`` together."""
    parts = [np.frombuffer(block.as_buffer(), np.int64).reshape(3, -1) for chunk in blocks.chunks for block in chunk if block.is_valid]
    return np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)


def _places(keys: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``sought`` is in the sorted ``keys``, and whether it is there at all."""
    place = np.searchsorted(keys, sought).clip(0, max(0, len(keys) - 1))
    return place, keys[place] == sought if len(keys) else np.zeros(len(sought), bool)


class Draws:
    """Even draws from 0 to 1 that depend on the keys alone, not on how rows are dealt to tasks."""

    def __init__(self, keys: np.ndarray, sweep: int):
        self.keys, self.number = keys.view(np.uint64), sweep << 32

    def __call__(self, at: np.ndarray) -> np.ndarray:
        self.number += 1
        h = self.keys[at] + np.uint64(self.number * 0x9E3779B97F4A7C15 % 2**64)
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            h = (h ^ h >> np.uint64(30)) * np.uint64(factor)
        return ((h ^ h >> np.uint64(31)) >> np.uint64(11)) * 2.0**-53


def seat(customers: np.ndarray, pull: np.ndarray, cut: float, draw: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sample how many tables the ``customers`` of each dish occupy.

    A new table is opened with weight ``pull``, an old one joined with weight (customers - ``cut`` * tables). The
    first 32 customers are seated one by one; after that the waits between new tables are drawn from the limit of the
    same product, so a dish costs as much as it has tables, not customers.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    at = np.nonzero(customers > 1)[0]
    for seated in range(1, 32):
        at = at[customers[at] > seated]
        if not len(at):
            return tables
        tables[at] += draw(at) * (pull[at] + seated - cut * tables[at]) < pull[at]
    at = at[customers[at] > 32]
    seated = np.full(len(at), 32.0)
    while len(at):
        base = cut * tables[at]
        with np.errstate(over="ignore", divide="ignore"):
            seated = base + (seated - base) * draw(at) ** (-1 / np.maximum(pull[at], 1e-12)) + 1
        more = seated <= customers[at]
        at, seated = at[more], seated[more]
        tables[at] += 1
    return tables


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple]]]:
    """Word hashes of several texts, each text closed by its end; the number of tokens of each; and their other columns."""
    ids, held, sizes, others, size = WordIds(), [], [], [], 0
    for batch in batches:
        columns = [column.to_pylist() for column in batch.columns]
        for *other, text in zip(*columns, strict=True):
            words = tokens(text)
            held.append(np.fromiter(map(ids.__getitem__, words), np.int64, len(words)))
            held.append(np.array([END]))
            sizes.append(len(words) + 1)
            others.append(other)
            if len(ids) > MEMORY:
                ids.clear()
            size += sizes[-1]
            if size > CHUNK:
                yield np.concatenate(held), np.array(sizes), others
                held, sizes, others, size = [], [], [], 0
    if sizes:
        yield np.concatenate(held), np.array(sizes), others


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for word, _, _ in _chunks(batches):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in np.unique(word, return_counts=True)], ["word", "n"])


def common_words(texts: DataFrame, ranges: int) -> np.ndarray:
    """Sorted hashes of the words that are most frequent in a part of the texts as large as four ranges.

    Which words these are decides where the gain of a pair is computed, not what it is.
    """
    part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(ranges)) < 4)
    counted = part.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return np.sort(counted.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word").toArrow()["word"].to_numpy())


def _ask(batches: Iterator[pa.RecordBatch], ranges: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks of the pairs of ``common`` words, counted as 0."""
    for word, _, _ in _chunks(batches):
        known = _places(common, word)[1]
        context, before = np.append(END, word[:-1]), np.append(_places(common, np.array([END]))[1], known[:-1])
        context, word = context[known & before], word[known & before]
        _, at = np.unique(pair_keys(context, word), return_index=True)
        numbers, blocks = _blocks(pair_keys(context[at], word[at]), ranges, context[at], word[at], np.zeros(len(at), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([False] * len(blocks)), pa.array(blocks, pa.binary())], ["range", "single", "block"])


def _count(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Blocks of counted pairs, and of counted words, which are ``single``."""
    for word, _, _ in _chunks(batches):
        context = np.append(END, word[:-1])
        key, at, n = np.unique(pair_keys(context, word), return_index=True, return_counts=True)
        own, times = np.unique(word, return_counts=True)
        for single, (numbers, blocks) in enumerate((_blocks(key, ranges, context[at], word[at], n), _blocks(own, ranges, own, own, times))):
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array([bool(single)] * len(blocks)), pa.array(blocks, pa.binary())], ["range", "single", "block"])


def _merge_counts(table: pa.Table, common: np.ndarray) -> pa.Table:
    """Add up the counts of one range: words, without a ``word`` beside their ``context``, and pairs.

    A pair seen once is left to those who hold the weights of its words if both are ``common`` and no other text asks for it.
    """
    single = table["single"][0].as_py()
    context, word, n = _unpacked(table["block"])
    key = context if single else pair_keys(context, word)
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    n = n[order]
    asked, n = np.minimum.reduceat(n, first) == 0, np.add.reduceat(n, first)
    at = order[first]
    implied = np.zeros(len(at), bool) if single else _places(common, context[at])[1] & _places(common, word[at])[1]
    kept = (n > 1) | (n == 1) & (asked | ~implied)
    at, n, implied = at[kept], n[kept], implied[kept]
    return pa.table({"context": context[at], "word": pa.nulls(len(at), pa.int64()) if single else pa.array(word[at]), "n": n, "implied": implied})


def _seat(batches: Iterator[pa.RecordBatch], cut: float, sweep: int) -> Iterator[pa.RecordBatch]:
    """Add how many ``tables`` the ``customers`` of each row occupy."""
    for batch in batches:
        key, customers, pull = (batch[name].to_numpy() for name in ("key", "customers", "pull"))
        yield batch.append_column("tables", pa.array(seat(customers, pull, cut, Draws(key, sweep))))


def _seated(dishes: DataFrame, cut: float, sweep: int) -> DataFrame:
    schema = ", ".join(f"{name} {kind}" for name, kind in dishes.dtypes)
    return dishes.mapInArrow(partial(_seat, cut=cut, sweep=sweep), f"{schema}, tables bigint").drop("key", "pull")


def _discount(once: int, twice: int) -> float:
    """The usual estimate from how many counts are one and two."""
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


@dataclass
class Model:
    """``words``: ``word, n, left`` (weight a context leaves to the parent) ``, p`` (probability in the parent).

    ``pairs``: ``context, word, n, own`` (weight of the pair itself) ``, implied`` (whether both words are common). The
    probability of a word after a context is (own + left * p) / (``STRENGTH`` + n of the context). ``once`` is the own
    weight of a pair seen once. ``unseen`` is the parent's probability of any new word. All weights are averages over the
    sweeps.
    """

    words: DataFrame
    pairs: DataFrame
    once: float
    unseen: float
    train_tokens: int
    distinct: int


def _parent(words: DataFrame, pairs: DataFrame, cut: float, sweep: int, tables: Tables) -> tuple[DataFrame, float]:
    """Seat the customers that the contexts' tables send on, and add this sweep's weights to the sums in ``words``.

    Gives ``word, n, left, p, lefts, ps`` and the probability of a new word.
    """
    sums = ["n", "lefts", "ps", "paired", "opened", "paired_after", "guests"]
    given = lambda df, word, **values: df.select(F.col(word).alias("word"), *((values.get(name, F.lit(0))).alias(name) for name in sums))
    contexts = pairs.groupBy("context").agg(F.sum("n").alias("n"), F.sum("tables").alias("tables"))
    dishes = pairs.groupBy("word").agg(F.sum("n").alias("n"), F.sum("tables").alias("tables"))
    served = tables.store(
        given(words, "word", n=F.col("n"), lefts=F.col("lefts"), ps=F.col("ps"))
        .unionByName(given(contexts, "context", paired=F.col("n"), opened=F.col("tables")))
        .unionByName(given(dishes, "word", paired_after=F.col("n"), guests=F.col("tables")))
        .groupBy("word").agg(*(F.sum(name).alias(name) for name in sums))
        # Pairs seen once, which ``pairs`` leaves out, have a table each, for the context as for the word.
        .select("word", "n", "lefts", "ps", (STRENGTH + cut * (F.col("n") - F.col("paired") + F.col("opened"))).alias("left"), (F.col("n") - F.col("paired_after") + F.col("guests")).alias("customers"))
    )
    guests, kinds, once, twice = served.agg(F.coalesce(F.sum("customers"), F.lit(0)), F.count("word"), F.count_if(F.col("customers") == 1), F.count_if(F.col("customers") == 2)).first()
    top_cut = _discount(once, twice)
    pull = F.lit((STRENGTH + top_cut * kinds) / (kinds + 1))
    seated = tables.store(_seated(served.withColumns({"key": F.col("word"), "pull": pull}), top_cut, sweep))
    new = (STRENGTH + top_cut * (seated.agg(F.sum("tables")).first()[0] or 0)) / (kinds + 1)
    p = (F.col("customers") - top_cut * F.col("tables") + new) / (STRENGTH + guests)
    weighed = seated.select("word", "n", "left", p.alias("p"), "lefts", "ps")
    if sweep:
        weighed = weighed.withColumns({"lefts": F.col("lefts") + F.col("left"), "ps": F.col("ps") + F.col("p")})
    return weighed, new / (STRENGTH + guests)


def _with_pull(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``pull``, the weight with which a context opens a new table for a word."""
    words = broadcast_if_small(words)
    left, p = words.select(F.col("word").alias("context"), "left"), words.select("word", "p")
    return pairs.join(left, "context").join(p, "word").withColumn("pull", F.col("left") * F.col("p")).drop("left", "p")


def fit(texts: DataFrame, sweeps: int = 2, tables: Tables | None = None, others: DataFrame | None = None, common: np.ndarray | None = None) -> Model:
    """Learn from the one column of ``texts``; its weights are averages over the ``sweeps``.

    Pairs of ``common`` words that are seen once are only stored if they occur in the ``others`` too.
    """
    tables, ranges = tables or Tables(texts.sparkSession, "language-model"), _ranges(texts)
    common = np.zeros(0, np.int64) if common is None else common
    kind = "range int, single boolean, block binary"
    blocks = texts.mapInArrow(partial(_count, ranges=ranges), kind)
    if others is not None:
        blocks = blocks.unionByName(others.mapInArrow(partial(_ask, ranges=ranges, common=common), kind))
    merge = partial(_merge_counts, common=common)
    first = len(tables.paths) + 1
    counts = tables.store(blocks.groupBy("range", "single").applyInArrow(lambda table: merge(table), "context bigint, word bigint, n bigint, implied boolean"))
    words = counts.filter("word IS NULL").select(F.col("context").alias("word"), "n", F.lit(0.0).alias("lefts"), F.lit(0.0).alias("ps"))
    pairs = counts.filter("word IS NOT NULL AND n > 1").select("context", "word", "n", "implied", F.lit(1).cast("bigint").alias("tables"), F.lit(0).cast("bigint").alias("total"))
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    paired, twice = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 2)).first()
    cut, unseen = _discount(train_tokens - paired, twice), 0.0
    words, _ = _parent(words, pairs, cut, 0, tables)
    for sweep in range(1, sweeps + 1):
        dishes = _with_pull(pairs.drop("tables"), words).withColumns({"key": pair_key("context", "word"), "customers": F.col("n")})
        seated = _seated(dishes, cut, sweep).drop("customers")
        pairs = tables.store(seated.withColumn("total", F.col("total") + F.col("tables")))
        words, new = _parent(words, pairs, cut, sweep, tables)
        unseen += new / sweeps
        tables.keep_last(3, first=first)  # the pairs, and the two that the words are read from; and the counts
    mean = words.select("word", "n", (F.col("lefts") / sweeps).alias("left"), (F.col("ps") / sweeps).alias("p"))
    weighed = pairs.select("context", "word", "n", (F.col("n") - cut * F.col("total") / sweeps).alias("own"), "implied")
    # In every sweep a pair seen once has one table, so it needs no seating.
    once = counts.filter("word IS NOT NULL AND n = 1").select("context", "word", "n", F.lit(1 - cut).alias("own"), "implied")
    return Model(mean, weighed.unionByName(once), 1 - cut, unseen, train_tokens, distinct)


def _terms(model: Model) -> DataFrame:
    """What a word or a stored pair adds to a text: ``key, n, known, base, score``.

    ``implied`` is what a task has added for the pair already, if it took it for one seen once.
    """
    base = F.log10((F.col("n") + 1) / F.lit(float(model.train_tokens + model.distinct + 1)))
    # A text's words are also its contexts, so what a context leaves to the parent is added with the word.
    score = F.log10("p") + F.log10(F.col("left") / (STRENGTH + F.col("n")))
    words = model.words.select(F.col("word").alias("key"), "n", F.lit(1).alias("known"), base.alias("base"), score.alias("score"), F.lit(0.0).alias("implied"))
    gain = F.log10(1 + F.col("own") / F.col("pull"))
    taken = F.when(F.col("implied"), F.log10(1 + model.once / F.col("pull"))).otherwise(0.0)
    pairs = _with_pull(model.pairs, model.words).select(
        pair_key("context", "word").alias("key"), "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), gain.alias("score"), taken.alias("implied")
    )
    return words.unionByName(pairs)


SUMS = {"row": pa.int64(), "doc_id": pa.int64(), "n_tokens": pa.int64(), "known": pa.int64(), "base": pa.float64(), "score": pa.float64()}


def _score(batches: Iterator[pa.RecordBatch], keys: np.ndarray, weights: np.ndarray, common: np.ndarray, left: np.ndarray, p: np.ndarray, once: float, ranges: int) -> Iterator[pa.RecordBatch]:
    """A row of sums for each text, in any range, and blocks of the terms that the task does not hold: term, text, times.

    The number of a ``row`` is odd if it was learned from. Its pairs of ``common`` words are first taken for pairs seen once.
    """
    start = _places(common, np.array([END]))
    schema = pa.schema([("range", pa.int32()), *SUMS.items(), ("block", pa.binary())])

    def out(n: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    for word, sizes, others in _chunks(batches):
        rows = np.array([row for row, _ in others], np.int64)
        text = np.tile(np.repeat(np.arange(len(sizes)), sizes), 2)
        key = np.concatenate([word, pair_keys(np.append(END, word[:-1]), word)])
        place, held = _places(keys, key)
        known, base, score, implied = (np.bincount(text[held], column[place[held]], len(sizes)).astype(float) for column in weights)
        at, there = _places(common, word)
        before, both = np.append(start[0], at[:-1]), np.append(start[1], there[:-1]) & there & (np.repeat(rows, sizes) % 2 == 1)
        gain = np.log10(1 + once / (left[before[both]] * p[at[both]]))
        score += np.bincount(text[: len(word)][both], gain, len(sizes)) - rows % 2 * implied
        ids = [doc_id for _, doc_id in others]
        yield out(len(rows), range=rows % ranges, row=rows, doc_id=ids, n_tokens=sizes, known=known.astype(np.int64), base=base, score=score)
        text, key = text[~held], key[~held]
        mixed = key.view(np.uint64) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        _, at, times = np.unique(mixed, return_index=True, return_counts=True)
        numbers, blocks = _blocks(key[at], ranges, key[at], rows[text[at]], times)
        yield out(len(blocks), range=numbers, block=blocks)


def _look_up(texts: pa.Table, terms: pa.Table) -> pa.Table:
    """The sums that are ready, and for each text what the terms of this range add to it."""
    ready = texts.filter(pc.is_valid(texts["row"])).select(list(SUMS))
    key, row, times = _unpacked(texts["block"])
    keys = terms["key"].to_numpy()
    order = np.argsort(keys)
    keys = keys[order]
    place, found = _places(keys, key)
    place, times = order[place[found]], times[found]
    rows, text = np.unique(row[found], return_inverse=True)
    known, base, score, implied = (np.bincount(text, times * terms[name].to_numpy()[place], len(rows)) for name in ("known", "base", "score", "implied"))
    score = score - rows % 2 * implied
    added = [rows, pa.nulls(len(rows), pa.int64()), np.zeros(len(rows), np.int64), known.astype(np.int64), base.astype(float), score.astype(float)]
    return pa.concat_tables([ready, pa.table([pa.array(column) for column in added], schema=ready.schema)])


def score_texts(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """The log10 probability of every whole text under a model of the texts that ``learn_from`` selects (else all).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text is its words and one end, which counts as
    a token; a null text is empty. Repeated rows are scored alike, and each counts in learning.

    Returns ``doc_id, n_tokens, n_known`` (tokens seen in learning), ``train_tokens, base_score`` (under single words
    with add-one smoothing), ``score``.
    """
    docs, tables = texts_in_python(docs), Tables(docs.sparkSession, "language-model")
    learned = F.coalesce(learn_from, F.lit(False)) if learn_from is not None else F.lit(True)
    learning, ranges = docs.filter(learned).select("text"), _ranges(docs)
    common = common_words(learning, ranges)
    model = fit(learning, tables=tables, others=docs.filter(~learned).select("text"), common=common)
    weighed = model.words.join(F.broadcast(docs.sparkSession.createDataFrame(pa.table({"word": common}))), "word").select("word", "left", "p").toArrow().sort_by("word")
    common, left, p = (weighed[name].to_numpy() for name in weighed.column_names)
    terms = tables.store(_terms(model))
    tables.keep_last(1)

    # Hold the most frequent terms: whole levels of frequency, as many as fit.
    level, least, room = F.floor(4 * F.log2("n")), 1 << 10, HELD_TERMS
    for row in sorted(terms.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row[1]
        if room < 0:
            break
        least = row.level
    held = terms.filter(level >= least).select("key", "known", "base", "score", "implied").toArrow()
    keys, *weights = (held[name].to_numpy() for name in held.column_names)
    order = np.argsort(keys)

    sums = "row bigint, doc_id bigint, n_tokens bigint, known bigint, base double, score double"
    row = 2 * F.monotonically_increasing_id() + learned.cast("int")
    parts = docs.select(row.alias("row"), F.col("doc_id").cast("bigint"), "text").mapInArrow(
        partial(_score, keys=keys[order], weights=np.array(weights, np.float64)[:, order], common=common, left=left, p=p, once=model.once, ranges=ranges), f"range int, {sums}, block binary"
    )
    rest = terms.filter(level < least).select(range_column("key", ranges).alias("range"), "key", "known", "base", "score", "implied")
    found = parts.groupBy("range").cogroup(rest.groupBy("range")).applyInArrow(_look_up, sums)
    sums = found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(F.sum(name).alias(name) for name in ("n_tokens", "known", "base", "score")))
    new = F.col("n_tokens") - F.col("known")
    return sums.select(
        "doc_id",
        "n_tokens",
        F.col("known").alias("n_known"),
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - new * float(np.log10(model.train_tokens + model.distinct + 1))).alias("base_score"),
        (F.col("score") + new * float(np.log10(model.unseen))).alias("score"),
    )
