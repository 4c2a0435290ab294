"""Finding benchmark passages inside documents by winnowing.

Of every window of words only the smallest hash of its k-word grams is kept as a fingerprint, with its position.
Two equal spans of ``window`` words always keep the same gram, so joining the fingerprints of documents and
benchmark items misses none. Each hit lines a document up with an item, and the words along that line are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.tables import ascii_lower, bind, broadcast_if_small, id_order, stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13


def word_list(text: Column) -> Column:
    """The words of a text: runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _fingerprints(hashes: Column, span: int) -> Column:
    """``array<struct<span, pos, gram>>``: for every ``span`` consecutive word hashes, one gram inside it."""
    choices = max(1, span // 2)
    k = span - choices + 1

    def gram(at: Column) -> Column:
        return F.xxhash64(*(hashes[at + i] for i in range(k)))

    # A gram's order and its position share one number, so a minimum carries the position along.
    ranked = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - k),
        lambda at: F.shiftleft(gram(at), 32) + at,
    )
    lowest = bind(
        ranked,
        lambda grams: F.transform(
            F.sequence(F.lit(0), F.size(grams) - choices),
            lambda at: F.least(*(grams[at + i] for i in range(choices))) if choices > 1 else grams[at],
        ),
    )
    chosen = F.transform(
        F.array_distinct(lowest),
        lambda value: F.struct(
            F.lit(span).alias("span"),
            value.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("pos"),
            gram(value.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")).alias("gram"),
        ),
    )
    return F.when(F.size(hashes) >= span, chosen).otherwise(F.array().cast("array<struct<span:int,pos:int,gram:bigint>>"))


def _occurrences(words: Column, hit: Column) -> Column:
    """Starts in the document of the item's windows that occur along the hit's line."""
    low = F.greatest(F.lit(0), -hit["shift"])
    high = F.least(F.size(hit["words"]), F.size(words) - hit["shift"]) - hit["span"]
    equal = F.filter(
        F.sequence(low, high),
        lambda at: F.slice(words, at + hit["shift"] + 1, hit["span"]) == F.slice(hit["words"], at + 1, hit["span"]),
    )
    return F.when(low <= high, F.transform(equal, lambda at: at + hit["shift"])).otherwise(F.array().cast("array<int>"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How many words of every document lie inside a window of some benchmark item.

    A window is ``window`` consecutive words of an item; a shorter item is one window. ``docs`` needs ``doc_id`` and
    ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are ignored. A null text has no words.
    Items without an identifier are listed as ``null``. Repeated rows of either table get the same result.

    Returns ``doc_id, n_words, n_hit, items`` (identifiers as strings, sorted), ``text_key`` (hash of the text).
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), id_order(F.col("doc_id")).alias("place"))
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), word_list(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    items = stored(
        items.distinct().withColumns({"span": F.least(F.size("words"), F.lit(window)), "item_key": F.xxhash64("item", "words")}), "benchmark-items"
    )
    spans = sorted(row.span for row in items.select("span").distinct().collect())  # at most ``window`` numbers

    def marks(words: Column) -> Column:
        found = [lambda hashes, span=span: _fingerprints(hashes, span) for span in spans or [window]]
        return bind(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.concat(*(f(hashes) for f in found)))

    # Four numbers a gram: the items' words stay behind, however long they are.
    in_items = stored(
        items.select("item_key", F.col("span").alias("own"), F.explode(marks(F.col("words"))).alias("mark"))
        .filter("own = mark.span")
        .select("item_key", F.col("mark.span").alias("span"), F.col("mark.pos").alias("at"), F.col("mark.gram").alias("gram")),
        "benchmark-grams",
    )
    in_texts = texts.select("place", "text_key", F.inline(marks(word_list(F.col("text")))))
    hits = stored(
        in_texts.join(broadcast_if_small(in_items), ["span", "gram"])
        .groupBy("place", "text_key", "item_key")
        .agg(F.collect_set(F.col("pos") - F.col("at")).alias("shifts")),
        "benchmark-hits",
    )
    # Only the texts of documents with a hit travel to their hits, and each item's words reach a document once.
    hit_texts = texts.join(broadcast_if_small(hits.select("place", "text_key").distinct()), ["place", "text_key"], "left_semi")
    hit = lambda shift: F.struct(F.col("own_words").alias("words"), F.col("span").alias("span"), shift.alias("shift"))
    starts = F.array_distinct(F.flatten(F.transform("shifts", lambda shift: _occurrences(F.col("words"), hit(shift)))))
    found = (
        hits.join(items.withColumnRenamed("words", "own_words"), "item_key")
        .join(hit_texts.select("place", "text_key", word_list(F.col("text")).alias("words")).dropDuplicates(["place", "text_key"]), ["place", "text_key"])
        .select("place", "text_key", "item", "span", starts.alias("starts"))
        .filter(F.size("starts") > 0)
    )
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda at: F.sequence(at, at + F.col("span") - 1))))
    marked = found.select("place", "text_key", "item", covered.alias("covered")).groupBy("place", "text_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).cast("bigint").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")
    )
    counted = texts.select("doc_id", "place", "text_key", F.size(word_list(F.col("text"))).cast("bigint").alias("n_words"))
    return counted.join(marked, ["place", "text_key"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        "text_key",
    )


def contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
