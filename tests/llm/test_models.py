"""Language identification and language-model scores: held-out accuracy, exact counts and proper probabilities."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import ENGLISH, GERMAN, sentence

from corpus_pipeline import known_language
from linkweave.llm import lm_scoring
from linkweave.llm.language_id import identify_languages, train
from linkweave.llm.lm_scoring import STRENGTH, Draws, fit, score_texts, seat


def test_held_out_languages(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, (ENGLISH, GERMAN)[i % 2], rng.randrange(5, 60)), ("en", "de")[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, learn_from=F.col("doc_id") < 150).collect()}
    assert all(found[i].lang_pred == lang and 0.5 <= found[i].score <= 1 for i, _, lang in rows if i >= 150)


def test_switches_within_a_text():
    rng = random.Random(9)
    model = train([("en", sentence(rng, ENGLISH, 60)) for _ in range(40)] + [("de", sentence(rng, GERMAN, 60)) for _ in range(40)])
    german, english = model.shares([f"{sentence(rng, ENGLISH, 30)} {sentence(rng, GERMAN, 10)}"])[0]
    assert english == pytest.approx(30, abs=3) and german == pytest.approx(10, abs=3)
    assert (np.diag(model.transitions) > model.transitions.mean()).all()


def test_texts_of_many_languages_stay_and_noise_goes(spark):
    rng = random.Random(10)
    words = {
        "en": ENGLISH,
        "de": GERMAN,
        "fr": "le vieux homme avec sa femme dans une maison près du port où ils sont venus pour écrire cette lettre".split(),
        "es": "el viejo hombre que estaba en la casa con su mujer cuando llegaron los barcos y nadie quiso hablar".split(),
    }
    rows = [(i, sentence(rng, words[lang], 40), lang) for i, lang in enumerate([*words] * 40)]
    mixed = [(1000 + i, " ".join(sentence(rng, some, 12) for some in words.values()), None) for i in range(20)]
    # Random letters, made up for the test.
    noise = [(2000 + i, sentence(rng, ["".join(rng.choices("bcdfgjkpqvwxz", k=6)) for _ in range(40)], 40), None) for i in range(20)]
    docs = spark.createDataFrame([*rows, *mixed, *noise], "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == {i for i, *_ in [*rows, *mixed]}


def test_languages_of_odd_texts(docs, nothing, rows):
    found = identify_languages(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {i for i, text, *_ in rows if not any(map(str.isalpha, text or ""))}
    assert identify_languages(nothing).count() == 0
    unlabelled = identify_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in unlabelled.collect()} == {("und", 0.0)}


def test_scores(docs, rows):
    learned = [row for row in rows if row[0] is not None and row[0] % 2 == 0]
    tokens = lambda text: [*(text or "").encode().lower().split(), b""]
    counts = Counter(token for row in learned for token in tokens(row[1]))
    total, distinct = sum(counts.values()), len(counts)
    found = score_texts(docs, learn_from=F.col("doc_id") % 2 == 0).collect()
    base = lambda text: sum(math.log10((counts[token] + 1) / (total + distinct + 1)) for token in tokens(text))
    wanted = [(row[0], len(tokens(row[1])), sum(counts[t] > 0 for t in tokens(row[1])), total, round(base(row[1]), 6)) for row in rows]
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == Counter(wanted)
    assert all(r.score < 0 for r in found)


def test_scores_beat_single_words(spark):
    rng = random.Random(12)
    rows = [(i, " ".join(sentence(rng, (ENGLISH, GERMAN)[i % 2], 40).split() + [f"w{rng.randrange(300)}"] * 2)) for i in range(400)]
    found = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), learn_from=F.col("doc_id") < 300).collect()
    unseen = [r for r in found if r.doc_id >= 300]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_scores_of_an_empty_table(nothing):
    assert score_texts(nothing).count() == 0


def test_predictions_are_distributions(spark):
    rng = random.Random(3)
    texts = [(sentence(rng, (ENGLISH, GERMAN)[i % 2], rng.randrange(30)),) for i in range(200)]
    model = fit(spark.createDataFrame(texts, "text string"))
    words = {r.word: r for r in model.words.collect()}
    own = {(r.context, r.word): r.own for r in model.pairs.collect()}
    assert sum(r.p for r in words.values()) + model.unseen == pytest.approx(1)
    for context, r in words.items():
        chances = [(own.get((context, word), 0) + r.left * words[word].p) / (STRENGTH + r.n) for word in words]
        assert min(chances) > 0 and sum(chances) + r.left * model.unseen / (STRENGTH + r.n) == pytest.approx(1)
    assert fit(spark.createDataFrame([], "text string")).unseen == 1


def test_rare_words_are_learned_in_context(spark):
    # Each of 2,000 words is followed by one of its own; all of them end alike.
    rows = [(i, f"a{i % 2000}xx b{i % 2000}xx") for i in range(6000)]
    rows += [(10_000 + i, f"a{i}xx b{i}xx") for i in range(50)] + [(20_000 + i, f"a{i}xx b{i + 1}xx") for i in range(50)]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 10_000).collect()}
    assert all(found[10_000 + i] > found[20_000 + i] + 2 for i in range(50))


def test_pairs_seen_once_count(spark):
    # Made-up words: each pair "a<i> b<i>" is learned once; the texts from 1000 on repeat it or mix it up.
    rows = [(i, f"a{i % 50}xx b{(i + i // 50) % 50}xx") for i in range(500)]
    rows += [(1000 + i, f"a{i}xx b{i}xx") for i in range(50)] + [(2000 + i, f"a{i}xx b{(i + 20) % 50}xx") for i in range(50)]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 500).collect()}
    assert sum(found[1000 + i] - found[2000 + i] for i in range(50)) > 50 * 0.05
    assert all(found[i] == pytest.approx(found[1000 + i]) for i in range(50))


@pytest.mark.parametrize("common", [0, 20])
def test_scores_do_not_depend_on_which_words_are_common(docs, monkeypatch, common):
    scored = lambda: sorted((r.doc_id or -1, r.n_tokens, round(r.score, 6)) for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect())
    whole = scored()
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", common)
    assert scored() == whole


@pytest.mark.parametrize("held", [0, 20])
def test_scores_do_not_depend_on_what_tasks_hold(docs, monkeypatch, held):
    whole = score_texts(docs).collect()
    monkeypatch.setattr(lm_scoring, "HELD_TERMS", held)
    rounded = lambda rows: Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows)
    parts = score_texts(docs).collect()
    assert rounded(parts) == rounded(whole)
    assert sum(r.score for r in parts) == pytest.approx(sum(r.score for r in whole), rel=0.02)


def test_seating_matches_one_by_one():
    rng = np.random.default_rng(6)
    customers, pull, cut, n = 400, 3.0, 0.4, 3000
    quick = seat(np.full(n, customers), np.full(n, pull), cut, Draws(np.arange(n), 1))
    tables = np.ones(n)
    for seated in range(1, customers):
        tables += rng.random(n) * (pull + seated - cut * tables) < pull
    assert quick.mean() == pytest.approx(tables.mean(), rel=0.03)
    assert quick.max() <= customers


def test_scores_do_not_depend_on_how_rows_are_dealt(spark, docs):
    scored = lambda table: sorted((r.doc_id or -1, r.n_tokens, round(r.score, 6)) for r in score_texts(table).collect())
    assert scored(docs) == scored(docs.repartition(7, "text"))
