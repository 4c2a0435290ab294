"""The corpus operators applied to whole tables: each function takes a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm.decontamination import benchmark_overlap, contaminated
from linkweave.llm.exact_dedup import exact_duplicates
from linkweave.llm.language_id import identify_languages
from linkweave.llm.line_dedup import drop_repeated_lines
from linkweave.llm.lm_scoring import score_texts
from linkweave.llm.passage_dedup import remove_repeated_passages
from linkweave.llm.preference_format import split_preferences
from linkweave.llm.sentencepiece_codec import Vocabulary, decode_pieces, encode_texts
from linkweave.llm.sharding import assign_shards
from linkweave.llm.simhash_dedup import near_duplicates
from linkweave.llm.substring_dedup import remove_repeated_strings


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(divisor: int) -> Column:
    """The documents kept from learning: one part in ``divisor``, drawn by the checksum of the identifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == 2, F.lit(False))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document and whether it stays."""
    return exact_duplicates(documents(spark, folder)).drop("text_key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, at most 16 MiB of text each."""
    return assign_shards(documents(spark, folder)).drop("hash")


def repeated_line_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many other documents made redundant, and the digest of what stays."""
    return drop_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words inside benchmark passages, the items they come from, and whether that is too many."""
    found = benchmark_overlap(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near copies."""
    return near_duplicates(documents(spark, folder)).drop("group_key", "text_key")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of those that have one."""
    predicted = identify_languages(documents(spark, folder), learn_from=~held_out(4))
    return predicted.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece identifiers, the text these decode to, and whether it is the document's own."""
    vocabulary = Vocabulary.load()
    keyed = documents(spark, folder).select("doc_id", F.xxhash64("text").alias("source_key"), "text")
    decoded = decode_pieces(encode_texts(keyed, vocabulary, keep=("doc_id", "source_key")), vocabulary)
    return decoded.select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", "text", (F.xxhash64("text") == F.col("source_key")).alias("exact")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a language model learned from six sevenths of them."""
    scores = score_texts(documents(spark, folder), learn_from=~held_out(7))
    return scores.select("doc_id", held_out(7).alias("held_out"), *scores.columns[1:])


def repeated_string_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those in strings of 100 bytes that stand earlier in the corpus, and the digest of the rest."""
    return remove_repeated_strings(documents(spark, folder), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in runs of 35 words that occur anywhere else too, and the digest of the rest."""
    return remove_repeated_passages(documents(spark, folder), length=35).select(
        "doc_id",
        "n_words",
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, passage: total + passage["n_words"]).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def preference_examples(spark: SparkSession, folder: str) -> DataFrame:
    """What both conversations of a pair share, and the turns with which either goes on."""
    return split_preferences(spark.read.parquet(f"{folder}/preference_pairs.parquet"))
