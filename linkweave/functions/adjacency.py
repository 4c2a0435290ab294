"""Column expressions for the adjacency line format.

A line of an adjacency dump reads ``<source id> TAB <dict literal>``, for example
``17\t{'4': 1, '92': 3}``. The dict maps quoted neighbour ids to positive link
counts. Nearly every line of a dump is written just like this and is read with NumPy, a
batch of lines at a time. Column expressions, which take many times as long, read the
others and tell what is wrong with invalid ones.

A line is valid when, after white space (space, TAB, CR, LF) is stripped from both
ends, it holds exactly one TAB; the text before it, trimmed of spaces, is a decimal
integer that fits in a bigint; the text after it, trimmed, is ``{`` then zero or
more comma-separated entries then ``}``. An entry is a key in matching single or
double quotes holding a decimal integer that fits in a bigint, a colon, and a
positive count written as plain digits. Spaces may surround every token. When a key
repeats inside one line the last occurrence wins, as it does for a Python dict.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of a raw line.
LINE_BLANKS = " \t\r\n"

# The patterns end in \z, because $ also matches before a final line break.
# One dict entry: quoted integer key (same quote on both sides), colon, digit count.
ENTRY_PATTERN = r"""^ *(?:'[+-]?[0-9]+'|"[+-]?[0-9]+") *: *[0-9]+ *\z"""
KEY_PATTERN = r"""^ *['"]([+-]?[0-9]+)['"]"""
COUNT_PATTERN = r": *([0-9]+) *\z"
ID_PATTERN = r"^[+-]?[0-9]+\z"
BODY_PATTERN = r"(?s)^\{.*\}\z"

# A whole line in the usual notation, and what leaves only its numbers.
PLAIN_LINE = r"^N\t\{('N': N(, 'N': N)*)?\}$".replace("N", "[1-9][0-9]{0,17}").replace("$", r"\z")
ONLY_DIGITS = bytes(code if chr(code) in "0123456789" else 32 for code in range(256))


def _bigint(text: Column) -> Column:
    return text.try_cast("bigint")


def _plain_lines(values: pa.Array) -> pa.Array:
    """``id, entries`` of the lines in the usual notation; ``id`` is null where a line takes a closer look."""
    plain = pc.fill_null(pc.match_substring_regex(values, PLAIN_LINE), False)
    lines = values.filter(plain)
    sizes = pc.count_substring(lines, ":").to_numpy(zero_copy_only=False).astype(np.int64)
    text = "".join(lines.to_pylist()).encode().translate(ONLY_DIGITS)
    numbers = np.fromstring(text, np.int64, sep=" ") if text else np.zeros(0, np.int64)
    source = np.cumsum(2 * sizes + 1) - 2 * sizes - 1
    dst, count = np.delete(numbers, source).reshape(-1, 2).T

    line = np.repeat(np.flatnonzero(plain), sizes)
    order = np.lexsort((dst, line))
    line, dst, count = line[order], dst[order], count[order]
    last = np.ones(len(line), bool)  # of the entries of a line that have the same key
    last[:-1] = (line[1:] != line[:-1]) | (dst[1:] != dst[:-1])
    ends = np.cumsum(np.bincount(line[last], minlength=len(values)))
    entries = pa.StructArray.from_arrays([pa.array(dst[last]), pa.array(count[last])], ["dst", "cnt"])
    ids = np.zeros(len(values), np.int64)
    ids[np.flatnonzero(plain)] = numbers[source]
    ids = pa.array(ids, mask=~plain.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays([ids, pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), entries)], ["id", "entries"])


def with_parsed_links(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id``, ``entries`` and ``reason`` columns parsed from a raw line column.

    ``entries`` is an ``array<struct<dst, cnt>>`` sorted by ``dst`` with repeated
    keys resolved last-wins; ``reason`` is null for a valid line and a short text
    otherwise; ``id`` and ``entries`` are null for invalid lines. The work is
    staged over a few projections so that every intermediate (the split fields,
    the entry array) is computed once per row rather than once per reference.
    """
    cols = [c for c in df.columns]
    plain = F.arrow_udf(_plain_lines, "id bigint, entries array<struct<dst: bigint, cnt: bigint>>")
    df = df.select("*", plain(F.col(value).cast("string")).alias("_plain"))
    cols.append("_plain")
    known = F.col("_plain.id").isNotNull()
    raw = F.when(~known, F.col(value))
    line = F.btrim(raw, F.lit(LINE_BLANKS))
    fields = F.split(line, "\t", -1)
    staged = df.select(
        *cols,
        line.alias("_line"),
        F.size(fields).alias("_n_fields"),
        F.btrim(F.get(fields, 0), F.lit(" ")).alias("_id_text"),
        F.btrim(F.get(fields, 1), F.lit(" ")).alias("_body"),
    )
    body = F.col("_body")
    inner = F.substring(body, F.lit(2), F.length(body) - 2)
    staged = staged.select(
        *cols,
        "_line",
        "_n_fields",
        "_id_text",
        "_body",
        F.when(F.btrim(inner, F.lit(" ")) == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(inner, ",", -1))
        .alias("_raw_entries"),
    )
    raw_entries = F.col("_raw_entries")
    staged = staged.select(
        *cols,
        "_line",
        "_n_fields",
        "_id_text",
        "_body",
        F.forall(raw_entries, lambda e: e.rlike(ENTRY_PATTERN)).alias("_entries_ok"),
        # Position (0-based) keeps the written order so that the last duplicate wins.
        F.array_sort(
            F.transform(
                raw_entries,
                lambda e, i: F.struct(
                    _bigint(F.regexp_extract(e, KEY_PATTERN, 1)).alias("dst"),
                    i.alias("pos"),
                    _bigint(F.regexp_extract(e, COUNT_PATTERN, 1)).alias("cnt"),
                ),
            )
        ).alias("_parsed"),
    )
    parsed = F.col("_parsed")
    id_text = F.col("_id_text")
    source = _bigint(id_text)
    values_ok = F.forall(parsed, lambda x: x["dst"].isNotNull() & x["cnt"].isNotNull() & (x["cnt"] > 0))
    reason = (
        F.when(known, F.lit(None))
        .when(raw.isNull(), F.lit("null line"))
        .when(F.col("_line") == F.lit(""), F.lit("empty line"))
        .when(F.col("_n_fields") < 2, F.lit("no TAB separator"))
        .when(F.col("_n_fields") > 2, F.lit("more than one TAB"))
        .when(~id_text.rlike(ID_PATTERN) | source.isNull(), F.lit("source id is not a bigint"))
        .when(~body.rlike(BODY_PATTERN), F.lit("links are not a braced dict"))
        .when(~F.col("_entries_ok"), F.lit("malformed dict entry"))
        .when(~values_ok, F.lit("key out of range or count not positive"))
    )
    staged = staged.select(*cols, source.alias("_source"), parsed, reason.alias("reason"))
    ok = F.col("reason").isNull()
    result = F.struct(
        F.when(known, F.col("_plain.id")).when(ok, F.col("_source")).alias("id"),
        F.when(known, F.col("_plain.entries")).when(ok, last_wins(parsed)).alias("entries"),
        F.col("reason").alias("reason"),
    )
    # The parse ends in a generator over a one-element array. Catalyst never pushes
    # a predicate on generator output below the generator, so filters such as
    # "valid lines only" run on the finished columns: each line is parsed exactly
    # once, in the tasks that read it, instead of again inside a pushed-down filter.
    return staged.select(*cols[:-1], F.inline(F.array(result)))


def last_wins(parsed: Column) -> Column:
    """Resolve repeated keys of a parsed entry array, keeping the last occurrence.

    Sorting on ``(dst, pos)`` puts duplicates next to each other with the last
    one at the end of its run, so an element survives when the next element has a
    different key. Each element is paired with the next key by ``zip_with`` against
    the key array shifted by one (the last element gets null), so no lambda refers
    back to the array itself: Catalyst may inline ``parsed`` into pushed-down
    filters, and the cost per line stays linear in its number of entries.
    """
    next_keys = F.slice(parsed["dst"], 2, F.greatest(F.size(parsed), F.lit(1)))
    paired = F.zip_with(
        parsed,
        next_keys,
        lambda x, nxt: F.struct(x["dst"].alias("dst"), x["cnt"].alias("cnt"), nxt.alias("nxt")),
    )
    kept = F.filter(paired, lambda z: z["nxt"].isNull() | (z["nxt"] != z["dst"]))
    return F.transform(kept, lambda z: F.struct(z["dst"].alias("dst"), z["cnt"].alias("cnt")))


def entries_to_map(entries: Column) -> Column:
    """``array<struct<dst, cnt>>`` with unique keys → ``map<bigint, bigint>``."""
    return F.map_from_entries(entries)


def dict_literal(links: Column) -> Column:
    """Format a neighbour → count map as a dict literal with ascending numeric keys.

    ``{}`` for an empty map, otherwise ``{'4': 1, '92': 3}``.
    """
    ordered = F.array_sort(F.map_entries(links))
    items = F.transform(
        ordered,
        lambda e: F.concat(F.lit("'"), e["key"].cast("string"), F.lit("': "), e["value"].cast("string")),
    )
    return F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}"))
