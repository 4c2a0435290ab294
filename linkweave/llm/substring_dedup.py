"""Removing every long string that already stands earlier in the corpus.

Equal strings are found on a Burrows-Wheeler transform, but only where a string can be repeated at all. Every window
of ``length`` bytes names an anchor, the smallest hash of the short grams inside it, so equal windows name equal
anchors. Neighbouring windows with one anchor form a stretch. Stretches are brought together by anchor:

* A stretch that is a copy of an earlier one is removed whole.
* Stretches of one anchor that differ are laid end to end and sorted by suffix. Common prefixes are then derived in
  order of their length: the boundaries between suffixes that differ within n bytes are carried over by backward
  extension to those that differ within n + 1. After ``length`` steps the suffixes without a boundary between them
  share a whole window, of which the earliest stays.
* When an anchor has more different stretches than one task should sort, they are dealt out anew by longer strings
  around the anchor, until every group fits. Each group then goes through the same transform.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.tables import id_order, stored, texts_in_python

GRAM = 32
# Bytes hashed together, and bytes of stretches sorted together.
BUFFER = 1 << 20
BLOCK = 1 << 21
LOW = np.uint64((1 << 24) - 1)
CODES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
FACTORS = np.random.default_rng(2).integers(1, 2**62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(29)


def _hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position, joined from hashes of lengths that are powers of two."""
    power, done, result, n = CODES[text], 0, None, len(text) - size + 1
    for bit in range(size.bit_length()):
        if size >> bit & 1:
            part = power[done : done + n]
            result = part.copy() if result is None else result * FACTORS[8 + bit] + part
            done += 1 << bit
        power = power[: -(1 << bit) or None] * FACTORS[bit] + power[1 << bit :] if len(power) > 1 << bit else power[:0]
    return _mix(result)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :])


def stretches(text: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first window and number of windows of every stretch.

    ``text`` may hold several texts; ``last`` tells for every position how many bytes its own text goes on.
    """
    grams = _hashes(text, GRAM)
    # The position of a gram stands in the low bits, which also settles ties for the leftmost.
    anchor = _lowest(grams & ~LOW | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & LOW
    valid = last[: len(anchor)] >= length
    first = valid.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | ~valid[:-1]
    starts = np.nonzero(first)[0]
    if not len(starts):
        return (np.empty(0, np.int64),) * 4
    count = np.add.reduceat(valid, starts, dtype=np.int64)
    content = np.add.reduceat(np.where(valid, _hashes(text, length), np.uint64(0)), starts)
    return grams[anchor[starts]].view(np.int64), content.view(np.int64), starts, count


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _occurrences(keys: list[np.ndarray], places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by keys and places: which are the first of their keys, and which are later at another place.

    Rows that are neither stand for the first one again, as repeated rows of a table do.
    """
    first = np.append(True, np.logical_or.reduce([key[1:] != key[:-1] for key in keys]))
    origin = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    return first, np.logical_or.reduce([place != place[origin] for place in places])


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Stretches of whole texts. Copies of a stretch seen in the same batch are marked ``done`` before any shuffle."""

    def out(parts: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch | None:
        sizes = np.array([len(part[3]) for part in parts])
        begin = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(part[3] for part in parts), np.uint8)
        last = np.repeat(begin + sizes, sizes) - np.arange(len(text))
        anchor, content, starts, count = stretches(text, last, length)
        owner = np.searchsorted(begin, starts, "right") - 1
        doc, mark, offset = (np.array([part[i] for part in parts], np.int64)[owner] for i in range(3))
        at = (starts - begin[owner] + offset) << 8 | count
        order = np.lexsort((at, mark, doc, content, anchor))
        if not len(order):
            return None
        anchor, content, doc, mark, at = (column[order] for column in (anchor, content, doc, mark, at))
        first, done = _occurrences([anchor, content], [doc, mark, at])
        # Known copies need no company, so they are dealt out evenly.
        anchor = np.where(done, _mix((doc * 31 + at).view(np.uint64)).view(np.int64), anchor)
        columns = {"anchor": anchor, "content": content, "doc": doc, "mark": mark.astype(np.int32), "at": at, "done": done}
        return _batch({name: column[first | done] for name, column in columns.items()})

    parts: list[tuple[int, int, int, bytes]] = []
    held = 0
    for batch in batches:
        for doc, mark, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for offset in range(0, len(text) - length + 1, BUFFER):
                piece = text[offset : offset + BUFFER + length - 1]
                parts.append((doc, mark, offset, piece))
                held += len(piece)
                if held >= BUFFER:
                    if found := out(parts):
                        yield found
                    parts, held = [], 0
    if parts and (found := out(parts)):
        yield found


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by anchor, content and place: copies, which go ``whole``, and first ones that differ.

    A first stretch whose anchor has no other content is dropped here. One row is held back between batches.
    """
    held, joined = None, False
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        anchor, content, done, *place = (table[name].to_numpy() for name in ("anchor", "content", "done", "doc", "mark", "at"))
        new, later = _occurrences([anchor, content], place)
        copy = done | later
        first = np.nonzero(new & ~done)[0]
        if not len(first):
            yield from table.select(["anchor", "doc", "mark", "at"]).append_column("whole", pa.array(copy)).combine_chunks().to_batches()
            continue
        rival = np.append(False, anchor[first[1:]] == anchor[first[:-1]])
        both = rival | np.append(rival[1:], False)
        if held is not None:
            both[0] |= joined
        last = first[-1]
        joined = bool(both[-1])
        keep = copy.copy()
        keep[first[:-1]] = both[:-1]
        rows = table.select(["anchor", "doc", "mark", "at"]).append_column("whole", pa.array(copy)).filter(pa.array(keep))
        held = table.slice(int(last), 1).combine_chunks().to_batches()[0]
        yield from rows.combine_chunks().to_batches()
    if held is not None and joined:
        yield pa.RecordBatch.from_arrays([*(held[name] for name in ("anchor", "doc", "mark", "at")), pa.array([False])], ["anchor", "doc", "mark", "at", "whole"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches asked for in each text."""
    for batch in batches:
        for doc, mark, text, asked in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            starts = [one["at"] >> 8 for one in asked]
            pieces = [text[s : s + (one["at"] & 255) + length - 1] for s, one in zip(starts, asked, strict=True)]
            n = len(asked)
            yield pa.RecordBatch.from_arrays(
                [pa.array([one["anchor"] for one in asked]), pa.array([doc] * n), pa.array([mark] * n, pa.int32()), pa.array([one["at"] for one in asked]), pa.array(pieces, pa.binary())],
                ["anchor", "doc", "mark", "at", "piece"],
            )


def sort_suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """Suffix order by the first ``length`` bytes at least, by doubling the compared prefix."""
    n, known = len(text), 7
    padded = np.append(text, np.zeros(known, np.uint8)).astype(np.int64)
    key = np.zeros(n, np.int64)
    for i in range(known):
        key = key << 8 | padded[i : n + i]
    while True:
        order = np.argsort(key).astype(np.int32)
        if known >= length:
            return order
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]), dtype=np.int32)
        key = rank * (n + 1)
        key[: n - known] += rank[known:] + 1
        known *= 2


def shared_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For sorted suffixes, the bytes each shares with the one before; ``length`` stands for that many or more.

    Works breadth first on the Burrows-Wheeler transform: if a suffix and the one before it in its letter's list have
    a boundary of n bytes between them, then the two extended by that letter differ after n + 1 bytes.
    """
    n = len(text)
    before = text[order - 1]  # the transform; the first suffix is preceded by the text's last byte
    by_letter = np.argsort(before, kind="stable").astype(np.int32)
    same = before[by_letter[1:]] == before[by_letter[:-1]]
    shared = np.full(n, length, np.int16)
    shared[np.append(True, ~same)] = 0
    # In the order of the extended suffixes: where each one, and the one before it, stood without the letter.
    target = np.nonzero(same)[0].astype(np.int32) + 1
    here, previous = by_letter[target], by_letter[target - 1]
    for value in range(1, length):
        boundary = np.cumsum(shared < value, dtype=np.int32)
        split = boundary[here] != boundary[previous]
        shared[target[split]] = value
        if value % 4 == 0 or value < 8:
            left = shared[target] == length
            target, here, previous = target[left], here[left], previous[left]
            if not len(target):
                break
    return shared


def repeated_windows(pieces: list[bytes], length: int) -> np.ndarray:
    """Which positions of the joined pieces start a window that also starts earlier in them.

    Every piece is followed by one zero byte; windows that reach over the end of a piece don't count.
    """
    text = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    inside = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text)) > length
    order = sort_suffixes(text, length)
    groups = np.nonzero(shared_prefixes(text, order, length) < length)[0]
    first = np.minimum.reduceat(np.where(inside[order], order, len(text)), groups)
    earliest = np.empty(len(text), np.int64)
    earliest[order] = np.repeat(first, np.diff(np.append(groups, len(text))))
    return inside & (earliest < np.arange(len(text)))


def _parts(group: list[tuple], length: int, width: int) -> list[tuple]:
    """Cut stretches of one anchor into parts and name each after more of its bytes than the anchor.

    A part holds the windows in which the anchor stands at one of ``width`` neighbouring offsets. These have all but
    ``width - 1`` of their bytes in common, and the hash of the common bytes takes the place of the anchor. Equal
    windows hold the anchor at the same offset, so they meet again.
    """
    pieces = [row[4] for row in group]
    text = np.frombuffer(b"\0".join([*pieces, bytes(length)]), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begin = np.cumsum(sizes + 1) - sizes - 1
    # The anchor is the leftmost of the lowest grams, in a stretch as in each of its windows.
    where = np.arange(begin[-1] + sizes[-1] + 1)
    grams = _hashes(text, GRAM)[: len(where)] & ~LOW | where.astype(np.uint64)
    grams[np.repeat(begin + sizes, sizes + 1) - where < GRAM] = ~np.uint64(0)
    anchor = (np.minimum.reduceat(grams, begin) & LOW).astype(np.int64)
    names = _hashes(text, length - width + 1).view(np.int64)
    most = anchor - begin
    least = most - (sizes - length)
    result = []
    for low in range(0, length - GRAM + 1, width):
        far, near = np.minimum(most, low + width - 1), np.maximum(least, low)
        some = np.nonzero(far >= near)[0]
        skipped, count = (most - far)[some].tolist(), (far - near + 1)[some].tolist()
        for i, name, skip, n in zip(some.tolist(), names[(anchor - low)[some]].tolist(), skipped, count, strict=True):
            _, doc, mark, at, piece = group[i]
            result.append((name, doc, mark, ((at >> 8) + skip) << 8 | n, piece[skip : skip + n + length - 1]))
    return result


def _with_copies(rows: Iterable[tuple]) -> Iterator[tuple[tuple, bool]]:
    """Rows sorted by anchor, piece and place, and whether the same piece stands at an earlier place.

    Rows of the same piece and place, as repeated rows of a table give them, come once.
    """
    first = None
    for row in rows:
        if first is None or row[0] != first[0] or row[4] != first[4]:
            first = row
            yield row, False
        elif row[1:4] != first[1:4]:
            yield row, True


def _compare(batches: Iterator[pa.RecordBatch], length: int, block: int, width: int) -> Iterator[pa.RecordBatch]:
    """Find repeated windows among stretches sorted by anchor, piece and place, a block of whole anchors at a time.

    Repeated windows have no ``piece``. The stretches of an anchor with over three blocks of different ones are passed
    on in parts that are still to be compared, see ``_parts``.
    """

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"anchor": pa.int64(), "doc": pa.int64(), "mark": pa.int32(), "at": pa.int64(), "piece": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    def sort_out(group: list[tuple]) -> pa.RecordBatch:
        group = sorted(group, key=lambda row: row[1:4])
        sizes = np.array([len(row[4]) + 1 for row in group])
        begin = np.cumsum(sizes) - sizes
        repeated = repeated_windows([row[4] for row in group], length)
        edges = np.diff(np.concatenate([[0], repeated.view(np.int8), [0]]))
        starts, ends = np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0]
        owner = np.searchsorted(begin, starts, "right") - 1
        at = np.array([row[3] for row in group], np.int64)[owner]
        at = ((at >> 8) + starts - begin[owner]) << 8 | ends - starts
        return table([(*group[i][:3], run, None) for i, run in zip(owner.tolist(), at.tolist(), strict=True)])

    def pass_on(group: list[tuple]) -> pa.RecordBatch:
        parts = sorted(_parts(group, length, width), key=lambda row: (row[0], row[4], *row[1:4]))
        return table([(*row[:4], None) if copy else row for row, copy in _with_copies(parts)])

    copies: list[tuple] = []
    done: list[tuple] = []  # rows of whole anchors
    own: list[tuple] = []  # rows of the present one
    anchor, done_bytes, own_bytes, crowded = None, 0, 0, False
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for row, copy in _with_copies(rows):
        if copy:
            copies.append((*row[:4], None))
            if len(copies) == 50_000:
                yield table(copies)
                copies = []
            continue
        if row[0] != anchor:
            if crowded and own:
                yield pass_on(own)
            elif own:
                done += own
                done_bytes += own_bytes
            anchor, own, own_bytes, crowded = row[0], [], 0, False
        own.append(row)
        own_bytes += len(row[4])
        if done and done_bytes + own_bytes > block:
            yield sort_out(done)
            done, done_bytes = [], 0
        if own_bytes > 3 * block:
            yield pass_on(own)
            own, own_bytes, crowded = [], 0, True
    if crowded and own:
        yield pass_on(own)
    elif own:
        done += own
    if done:
        yield sort_out(done)
    if copies:
        yield table(copies)


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, gone in zip(batch["text"], batch["gone"], strict=True):
            text, at = text.as_py(), np.sort(gone.values.to_numpy()) if gone.is_valid else np.empty(0, np.int64)
            if not len(at):
                removed.append(0)
                spans.append(0)
                kept.append(text)
                continue
            start = at >> 8
            end = np.maximum.accumulate(start + (at & 255) + length - 1)
            new = np.append(True, start[1:] > end[:-1])
            start, end = start[new], end[np.append(new[1:], True)]
            rest = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True))
            removed.append(len(text) - len(rest))
            spans.append(len(start))
            kept.append(rest)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([r + len(k) for r, k in zip(removed, kept, strict=True)], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_strings(docs: DataFrame, length: int = 100, block: int = BLOCK) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further left in the same one; overlapping copies count.
    Strings are compared as they stand in the input. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Texts are UTF-8 bytes, a null text is empty. Documents without ``doc_id`` come last. Rows equal in ``doc_id`` and
    text count as one document and get the same result. ``length`` may be 64 to 250.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) ``, kept`` (the other bytes; a cut may
    split a character, so they are binary).
    """
    if not 2 * GRAM <= length <= 250:
        raise ValueError("length must be between 64 and 250")
    texts = texts_in_python(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        id_order(F.col("doc_id")).alias("doc"),
        F.hash("text").alias("mark"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )
    found = texts.select("doc", "mark", "text").mapInArrow(
        partial(_stretches, length=length), "anchor bigint, content bigint, doc bigint, mark int, at bigint, done boolean"
    )
    judged = stored(
        found.repartition("anchor")
        .sortWithinPartitions("anchor", "content", "doc", "mark", "at")
        .mapInArrow(_judge, "anchor bigint, doc bigint, mark int, at bigint, whole boolean"),
        "repeated-stretches",
    )
    asked = judged.filter("NOT whole").groupBy("doc", "mark").agg(F.collect_list(F.struct("anchor", "at")).alias("asked"))
    pieces = (
        texts.join(asked, ["doc", "mark"])
        .select("doc", "mark", "text", "asked")
        .mapInArrow(partial(_cut, length=length), "anchor bigint, doc bigint, mark int, at bigint, piece binary")
    )
    gone = judged.filter("whole").select("doc", "mark", "at")
    width = GRAM
    while True:
        compared = stored(
            pieces.repartition("anchor")
            .sortWithinPartitions("anchor", "piece", "doc", "mark", "at")
            .mapInArrow(partial(_compare, length=length, block=block, width=width), pieces.schema),
            "compared-stretches",
        )
        gone = gone.unionByName(compared.filter("piece IS NULL").select("doc", "mark", "at"))
        pieces = compared.filter("piece IS NOT NULL")
        if pieces.isEmpty():
            break
        # Parts of width 1 are single windows named after all their bytes, so no name has many different ones.
        width = max(width // 4, 1)
    gone = gone.groupBy("doc", "mark").agg(F.collect_list("at").alias("gone"))
    return (
        texts.join(gone, ["doc", "mark"], "left")
        .select("doc_id", "text", "gone")
        .mapInArrow(partial(_remove, length=length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )
