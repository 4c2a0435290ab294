"""SentencePiece encoding, preference formatting and sharding."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import as_pieces
from linkweave.llm.preference_format import render_preferences, split_preferences
from linkweave.llm.sentencepiece_codec import Encoder, Vocabulary, decode_pieces, encode_texts
from linkweave.llm.sharding import assign_shards, write_shards
from texts import by_id


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def best_score(text, vocabulary):
    """The score of the best path over the whole text, tried piece by piece."""
    scores = {piece: vocabulary.scores[i] for i, piece in vocabulary.texts.items()}
    unknown = min(scores.values()) - 10
    best = [0.0]
    for end in range(1, len(text) + 1):
        options = [best[start] + scores[text[start:end]] for start in range(max(0, end - 20), end) if text[start:end] in scores]
        best.append(max(options, default=best[end - 1] + unknown))
    return best[-1]


def test_best_paths(vocabulary):
    codec, decode = Encoder(vocabulary), vocabulary.decoder()
    for text in ("the harbour", "  two  spaces ", "Ünïcödé und Straße", "antidisestablishmentarianism", "日本語 text", "x" * 50):
        pieces = codec.encode(text)
        assert decode(pieces) == text
        assert sum(vocabulary.scores[i] for i in pieces if i in vocabulary.scores) == pytest.approx(best_score(f" {text}", vocabulary))


def test_every_text_survives(docs, nothing, rows, vocabulary, spark):
    # Made-up texts with characters outside the vocabulary, its own space mark and control characters.
    texts = [row[:2] for row in rows] + [(9000, "▁a ▁"), (9001, "😀\x00\x01\r\n"), (9002, "�🏴‍☠️")]
    encoded = encode_texts(spark.createDataFrame(texts, "doc_id bigint, text string"), vocabulary)
    key = lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    assert sorted(((r.doc_id, r.text) for r in decode_pieces(encoded, vocabulary).collect()), key=key) == sorted(texts, key=key)
    assert decode_pieces(encode_texts(nothing, vocabulary), vocabulary).count() == 0


def test_encoding_and_decoding_are_separate_passes(docs, spark):
    plan = as_pieces(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_a_small_vocabulary():
    vocabulary = Vocabulary({300: " a", 301: "b", 302: "ab", 303: " "}, {300: -1.0, 301: -1.0, 302: -1.5, 303: -3.0}, list(range(256)))
    codec, decode = Encoder(vocabulary), vocabulary.decoder()
    assert codec.encode("ab ab").tolist() == [300, 301, 300, 301]
    assert codec.encode("bab").tolist() == [303, 301, 302]
    assert codec.encode("c").tolist() == [303, ord("c")]
    assert codec.encode("a a").tolist() == [300, 300] and decode(codec.encode("ba a?")) == "ba a?"


def conversation_pairs(seed: int) -> list[tuple]:
    """Made-up pairs of conversations with nulls, equal sides and sides that break off early."""
    rng = random.Random(seed)
    turn = lambda: rng.choice([None, *({"role": role, "text": text} for role in ("user", "assistant", "assistant", None) for text in ("Hi", "hi", "No", "", None))])
    pairs = []
    for i in range(300):
        shared = [turn() for _ in range(rng.randrange(4))]
        sides = [rng.choice([None, shared, *[shared + [turn() for _ in range(rng.randrange(6))]] * 6]) for _ in range(2)]
        pairs.append((i, *sides, "x"))
    return [*pairs, pairs[7], (None, *pairs[8][1:]), (301, [{"role": "assistant", "text": str(i)} for i in range(3000)], [{"role": "assistant", "text": "0"}] * 2, "x")]


def plain_split(chosen, rejected):
    sides = [[(t or {}).get("role") for t in side or []] for side in (chosen, rejected)]
    sides = [[(role, (t or {}).get("text")) for role, t in zip(roles, side or [], strict=True)] for roles, side in zip(sides, (chosen, rejected), strict=True)]
    n = 0
    while n < min(map(len, sides)) and sides[0][n] == sides[1][n]:
        n += 1
    rest = [[(*turn, turn[0] == "assistant" and bool(turn[1])) for turn in side[n:]] for side in sides]
    return (sides[0][:n], *rest) if all(any(turn[2] for turn in side) for side in rest) else None


PAIRS = "pair_id bigint, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string"


def test_preferences_match_a_plain_version(spark):
    pairs = conversation_pairs(4)
    found = split_preferences(spark.createDataFrame(pairs, PAIRS)).collect()
    made = sorted(((r.pair_id, *([tuple(turn) for turn in part] for part in r[1:])) for r in found), key=repr)
    wanted = sorted(((pair_id, *split) for pair_id, *sides, _ in pairs if (split := plain_split(*sides))), key=repr)
    assert made == wanted and 20 < len(wanted) < len(pairs)
    assert split_preferences(spark.createDataFrame([], PAIRS)).count() == 0


def test_preferences_are_rendered_with_their_mask(spark):
    # An invented conversation.
    said = lambda *turns: [{"role": role, "text": text} for role, text in turns]
    shared = [("system", "Be brief."), (None, "Hello")]
    row = (1, said(*shared, ("assistant", "Hi"), ("user", None)), said(*shared, ("assistant", "No")), "x")
    found = render_preferences(split_preferences(spark.createDataFrame([row], PAIRS))).first()
    assert found.prompt == "<|system|>\nBe brief.<|end|>\n<|unknown|>\nHello<|end|>\n"
    assert [tuple(p) for p in found.chosen] == [("<|assistant|>\n", False), ("Hi<|end|>\n", True), ("<|user|>\n", False), ("<|end|>\n", False)]
    assert [tuple(p) for p in found.rejected] == [("<|assistant|>\n", False), ("No<|end|>\n", True)]


def test_shards(docs, nothing, rows, fresh_dir):
    limit = 2000
    found = assign_shards(docs, max_bytes=limit).collect()
    sizes, members = defaultdict(int), defaultdict(set)
    for r in found:
        sizes[r.shard] += r.n_bytes
        members[r.shard].add((r.doc_id, r.n_bytes))
    assert len(found) == len(rows)
    assert sum(r.n_bytes for r in found) == sum(len((row[1] or "").encode()) for row in rows)
    assert all(r.shard_bytes == sizes[r.shard] and r.fits == (sizes[r.shard] <= limit) for r in found)
    assert all(len(members[shard]) == 1 for shard, size in sizes.items() if size > limit)
    assert math.isclose(sum(2.0 ** -len(shard) for shard in sizes), 1, abs_tol=0.5)
    # Only buckets over the limit are split: two sister shards never fit one shard together.
    assert all(sizes[s] + sizes[s[:-1] + "10"[int(s[-1])]] > limit for s in sizes if s and s[:-1] + "10"[int(s[-1])] in sizes)
    assert assign_shards(nothing).count() == 0
    write_shards(docs, assign_shards(docs, max_bytes=limit), f"{fresh_dir}/shards")
    written = docs.sparkSession.read.parquet(f"{fresh_dir}/shards")
    assert by_id(written.select(*docs.columns).collect()) == by_id(rows)
