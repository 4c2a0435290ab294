"""From raw documents to training sequences, in five stages.

Documents without a recognisable language go, then exact copies, near copies and documents that quote a benchmark;
what is left is encoded into pieces. Every stage reads what the one before it wrote, so a stopped run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm.decontamination import benchmark_overlap, contaminated
from linkweave.llm.exact_dedup import exact_duplicates
from linkweave.llm.language_id import UNKNOWN, identify_languages
from linkweave.llm.sentencepiece_codec import Vocabulary, decode_pieces, encode_texts
from linkweave.llm.simhash_dedup import near_duplicates
from linkweave.llm.tables import broadcast_if_small, id_order, stored
from linkweave.session import new_run_dir

# How well a text must suit the learned languages, alone or mixed. Language lies near 1 and random letters around a half.
LEAST_FIT = 0.6


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and ``text_key`` are in the stored table ``chosen``."""
    same = docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (F.xxhash64(docs["text"]) == chosen["text_key"])
    return docs.join(broadcast_if_small(chosen), same, "left_semi")


def _one_each(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Like ``_only``, but a single row where rows equal in both stand several times (``copies``) in ``docs``."""
    chosen = stored(chosen, "kept-documents")
    repeated = _only(docs, chosen.filter("copies > 1")).dropDuplicates(["doc_id", "text"])
    return _only(docs, chosen.filter("copies = 1")).unionByName(repeated)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose words suit no language; how many languages a text mixes does not matter."""
    found = identify_languages(docs).filter((F.col("lang_pred") != UNKNOWN) & (F.col("fit") >= LEAST_FIT))
    return _only(docs, stored(found.select("doc_id", "text_key"), "known-languages"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    by_row = exact_duplicates(docs).groupBy("doc_id", "text_key")
    return _one_each(docs, by_row.agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("copies")).filter("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    place = F.struct(id_order(F.col("doc_id")).alias("place"), "text_key", "doc_id")
    counted = near_duplicates(docs).groupBy("group_key", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    first = counted.groupBy("group_key").agg(F.min_by(F.struct("doc_id", "text_key", "copies"), place).alias("first"))
    return _one_each(docs, first.select("first.*"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote benchmark items at length."""
    overlap = benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    clean = overlap.filter(~contaminated(F.col("n_words"), F.col("n_hit")))
    return _only(docs, stored(clean.select("doc_id", "text_key").distinct(), "clean-documents"))


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; ``pieces`` joins the documents' columns, and ``text`` is what the pieces decode to."""
    vocabulary = Vocabulary.load()
    # In one pass, every core would run a Python process for each of the two.
    encoded = stored(encode_texts(docs, vocabulary, keep=docs.columns), "encoded-documents")
    decoded = decode_pieces(encoded, vocabulary)
    return decoded.select(*(name for name in docs.columns if name != "pieces"), "pieces")


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("encoding", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``, writing each stage's result to the shared work folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
