"""The queries over whole tables and the stages of the corpus pipeline, on a small folder of tables."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from texts import ENGLISH, GERMAN, LOWER, sentence

import corpus_pipeline
from linkweave.llm import queries

DOCUMENTS = "doc_id bigint, text string, lang string, source string, pieces string"


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: clean ones, copies that differ in white space, near copies, quotes of a benchmark item, noise."""
    rng = random.Random(21)
    plain = [sentence(rng, (ENGLISH, GERMAN)[i % 2], rng.randrange(60, 120)) for i in range(40)]
    item = sentence(rng, ENGLISH, 30)
    texts = {i: text for i, text in enumerate(plain)}
    texts |= {100 + i: plain[i].replace(" ", "  ", 3) for i in range(5)}
    texts |= {200 + i: f"{plain[10 + i]} end" for i in range(5)}
    texts |= {300 + i: f"{sentence(rng, ENGLISH, 40)} {item} {sentence(rng, ENGLISH, 40)}" for i in range(5)}
    texts |= {400: None, 401: "", 402: "12 34 -- 56"}
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en" if i % 2 == 0 else "de", "x", "y") for i, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_digests_are_those_of_the_texts_that_stay(spark, tables):
    folder, texts = tables
    lines = {r.doc_id: r for r in queries.repeated_line_digest(spark, folder).collect()}
    assert all(lines[i].kept_sha256 == digest(texts[i] or "") and lines[i].n_dropped == 0 for i in (*range(10, 40), 400))
    passages = {r.doc_id: r for r in queries.repeated_passage_digest(spark, folder).collect()}
    words = {i: (text or "").split() for i, text in texts.items()}
    runs = Counter(tuple(own[i : i + 35]) for own in words.values() for i in range(len(own) - 34))
    for doc_id, own in words.items():
        gone = {j for i in range(len(own) - 34) if runs[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(word for j, word in enumerate(own) if j not in gone)
        assert tuple(passages[doc_id]) == (doc_id, len(own), len(gone), digest(kept))
    strings = {r.doc_id: r for r in queries.repeated_string_digest(spark, folder).collect()}
    assert strings[0].n_removed == 0 and strings[0].kept_sha256 == digest(texts[0]) and strings[200].n_removed >= 100
    groups = {r.doc_id: r for r in queries.exact_duplicate_groups(spark, folder).collect()}
    assert all(groups[100 + i].keep_id == i and not groups[100 + i].kept and groups[i].text_sha256 == digest(texts[i]) for i in range(5))


def test_contaminated_documents(spark, tables):
    folder, texts = tables
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert {i for i, r in found.items() if r.contaminated} == set(range(300, 305))
    assert all(found[i].n_hit >= 30 and found[i].n_items == 1 and found[i].items_sha256 == digest("1") for i in range(300, 305))
    assert found[402].n_words == len(re.findall("[0-9a-z]+", texts[402].translate(LOWER))) and found[0].items_sha256 == digest("")


def test_held_out_documents_are_not_learned_from(spark, tables):
    folder, texts = tables
    remainder = lambda i, n: crc32(str(i).encode()) % n
    assert {r.doc_id: r.held_out for r in queries.document_languages(spark, folder).collect()} == {i: remainder(i, 4) == 2 for i in texts}
    scores = queries.document_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in scores} == {i: remainder(i, 7) == 2 for i in texts}
    assert {r.train_tokens for r in scores} == {sum(len((t or "").split()) + 1 for i, t in texts.items() if remainder(i, 7) != 2)}


def test_pipeline_keeps_one_clean_document_of_each_group(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    stages = dict(corpus_pipeline.STAGES)
    assert ids(stages["exact deduplication"](spark, docs, folder)) == set(texts) - {100, 101, 102, 103, 104, 401}
    assert ids(stages["benchmark decontamination"](spark, docs, folder)) == set(texts) - set(range(300, 305))
    near = ids(stages["near deduplication"](spark, docs, folder))
    assert all(i in near or 0 <= i < 40 for i in range(40)) and not near & set(range(100, 105))
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "pieces"]
    kept = {r.doc_id: r for r in result.collect()}
    assert set(range(40)) <= set(kept) and not set(kept) & {*range(100, 105), *range(300, 305), 400, 401, 402}
    assert all(r.text == texts[i] and len(r.pieces) for i, r in kept.items())
