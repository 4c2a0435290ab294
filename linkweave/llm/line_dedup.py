"""Dropping lines that many documents share.

Lines are exploded, normalised and hashed; the documents of each hash are counted; lines over the threshold are
dropped by position, and the texts are put together again from the lines that stay. Only hashes and positions
are shuffled with the lines, never their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.tables import SPACES, ascii_lower, bind, id_order, stored


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Drop every line that an earlier document also holds, and return the texts that remain.

    Lines end at ``\\n``; a null or empty text is one empty line. A line's key is the line without white space at
    both ends and with A-Z lower-cased. Keys of at least ``min_chars`` characters found in ``min_docs`` documents or more
    keep their lines only in the document with the smallest ``doc_id``. Rows that share a ``doc_id`` count as one
    document, and so do all rows without one, which come last.

    Returns ``doc_id, n_lines`` (before dropping), ``n_dropped, text`` (the lines that stay, joined by ``\\n``).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", id_order(F.col("doc_id")).alias("place"), F.xxhash64("text").alias("text_key")
    )
    key = ascii_lower(F.trim(F.col("line"), F.lit(SPACES)))
    lines = stored(
        texts.select("place", "text_key", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .select("place", "text_key", "pos", key.alias("key"))
        .filter(F.length("key") >= min_chars)
        .select("place", "text_key", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line-keys",
    )
    # Stored, so that adaptive execution may split the rows of a very common line in the join.
    shared = stored(
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("place").alias("n_docs"), F.min("place").alias("first"))
        .filter((F.col("n_docs") >= min_docs) & (F.col("n_docs") > 1))
        .drop("n_docs"),
        "shared-lines",
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .filter("place > first")
        .groupBy("place", "text_key")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    n_lines = F.size(F.split("text", "\n"))
    rest = bind(
        F.split("text", "\n"),
        lambda all_lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"), lambda i: all_lines[i]),
            "\n",
        ),
    )
    return texts.join(dropped, ["place", "text_key"], "left").select(
        "doc_id",
        n_lines.cast("bigint").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("bigint").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
    )
