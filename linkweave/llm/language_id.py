"""Language identification with a linear-chain conditional random field over words.

Every word is scored for every language by its character n-grams with word boundaries (which are its affixes among
others) and by a lexicon of frequent words. Learned transitions join the words of a text, and forward-backward
gives each word's language in context, also where a text switches between languages. The language with the largest
share of a text's words is its language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.tables import texts_in_python

UNKNOWN = "und"
BUCKETS = 1 << 17
# Texts are labelled in stretches of about this many characters, which bounds the memory of very long ones.
STRETCH = 1 << 15
# Characters labelled together, and distinct words a task remembers before it starts afresh.
BATCH_CHARS = 1 << 21
MEMORY = 150_000


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """``(word, feature)`` pairs: n-grams of two to four characters of ``^word$``, and the word itself if in the lexicon."""
    sizes = np.array([len(word) + 2 for word in words], np.int64)
    codes = np.frombuffer("".join(f"^{word}$" for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    owners, features, gram = [], [], codes.copy()
    for n in (2, 3, 4):
        gram = gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        inside = left[: len(gram)] >= n
        mixed = (gram[inside] ^ gram[inside] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        owners.append(owner[: len(gram)][inside])
        features.append((mixed >> np.uint64(40)).astype(np.int64) % BUCKETS)
    known = [(i, BUCKETS + lexicon[word]) for i, word in enumerate(words) if word in lexicon]
    owners.append(np.array([i for i, _ in known], np.int64))
    features.append(np.array([f for _, f in known], np.int64))
    return np.concatenate(owners), np.concatenate(features)


def known_share(words: list[str], owner: np.ndarray, feature: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The share of each word's n-grams that are ``known``; a word of n letters has 3n."""
    grams = feature < BUCKETS
    found = np.bincount(owner[grams], known[feature[grams]], len(words))
    return found / np.maximum(1, 3 * np.array([len(word) for word in words], np.int64))


def familiar(texts: list[tuple[str, str]], languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``texts``, and for each language the mean share of a word's n-grams that other texts hold too."""
    holders, parts = np.zeros(BUCKETS, np.int64), []
    for language, text in texts:
        words = [word for word in map(letters, text.lower().split()) if word]
        if words:
            owner, feature = word_features(words, {})
            holders[np.unique(feature)] += 1
            parts.append((languages.index(language), words, owner, feature))
    shares, sizes = np.zeros(len(languages)), np.zeros(len(languages))
    for language, words, owner, feature in parts:
        shares[language] += known_share(words, owner, feature, holders > 1).sum()
        sizes[language] += len(words)
    return holders > 0, shares / np.maximum(1, sizes)


@dataclass
class LanguageModel:
    """Learned weights: one row per feature, log transition scores, and the frequent words that have features.

    ``known`` marks the n-grams met in learning, and ``usual`` is the share of them in new words of each language.
    """

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    known: np.ndarray
    usual: np.ndarray

    def emissions(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each word for each language, and the share of its n-grams that are known.

        The scores are scaled to a largest value of one; a word without letters is neutral.
        """
        plain = [letters(word) for word in words]
        owner, feature = word_features(plain, self.lexicon)
        scores = np.stack([np.bincount(owner, column[feature], len(words)) for column in self.weights.T], axis=1)
        scores[[not word for word in plain]] = 0
        return np.exp(scores - scores.max(1, keepdims=True)), known_share(plain, owner, feature, self.known)

    def shares(self, texts: list[str]) -> np.ndarray:
        """Per text, the expected number of words in each language, over words with letters."""
        return self._label(texts, defaultdict(int), [])[:, :-1]

    def _label(self, texts: list[str], index: defaultdict, table: list[np.ndarray]) -> np.ndarray:
        """Per text, the words in each language, and in the last column the sum of their known shares."""
        if not self.languages:
            return np.zeros((len(texts), 1))
        before = len(index)
        index.default_factory = index.__len__
        rows = [np.fromiter(map(index.__getitem__, text.lower().split()), np.int64) for text in texts]
        if len(index) > before:
            fresh = list(index)[before:]
            spoken = np.array([any(map(str.isalpha, word)) for word in fresh])
            table.append(np.column_stack([*self.emissions(fresh), spoken]))
            table[:] = [np.concatenate(table)]
        sizes = np.array([len(row) for row in rows])
        order = np.argsort(-sizes, kind="stable")
        total = np.zeros((len(texts), len(self.languages) + 1))
        if not sizes.any():
            return total
        ids = np.concatenate([rows[i] for i in order])
        sizes = sizes[order]
        starts = np.cumsum(sizes) - sizes
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")  # texts that still have a word
        step = np.exp(self.transitions)
        emitted, known, spoken = table[0][ids, :-2], table[0][ids, -2], table[0][ids, -1:]
        filled = sizes > 0
        total[filled, -1] = np.add.reduceat(known, starts[filled])
        forward = np.empty_like(emitted)
        state = np.full((len(texts), len(self.languages)), 1.0)
        for t, n in enumerate(active):
            at = starts[:n] + t
            state = (state[:n] @ step if t else state[:n]) * emitted[at]
            state /= state.sum(1, keepdims=True)
            forward[at] = state
        back = np.full((len(texts), len(self.languages)), 1.0)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            both = forward[at] * back[:n]
            total[:n, :-1] += both / both.sum(1, keepdims=True) * spoken[at]
            ahead = (emitted[at] * back[:n]) @ step.T
            back[:n] = ahead / ahead.sum(1, keepdims=True)
        result = np.empty_like(total)
        result[order] = total
        return result


def train(texts: list[tuple[str, str]], rounds: int = 60, span: int = 64, seed: int = 7) -> LanguageModel:
    """Fit the field to ``(language, text)`` pairs by maximum likelihood.

    Training sequences of ``span`` words are spliced from stretches of texts in different languages, so that the
    transitions learn how likely a switch is compared with the evidence of the words.
    """
    languages = sorted({language for language, _ in texts})
    rng = np.random.default_rng(seed)
    pieces: list[tuple[int, list[str]]] = []
    for language, text in texts:
        words = [word for word in map(letters, text.lower().split()) if word]
        while words:
            n = int(rng.integers(5, 40))
            pieces.append((languages.index(language), words[:n]))
            words = words[n:]
    order = rng.permutation(len(pieces))
    stream = [word for i in order for word in pieces[i][1]]
    truth = np.array([pieces[i][0] for i in order for _ in pieces[i][1]], np.int64)
    n_rows = max(1, len(stream) // span)
    if len(stream) < span:
        span = max(1, len(stream))
    types, ids = np.unique(np.array(stream[: n_rows * span], object).astype(str), return_inverse=True) if stream else (np.array([], str), np.array([], np.int64))
    counts = np.bincount(ids, minlength=len(types))
    lexicon = {str(types[i]): n for n, i in enumerate(np.nonzero(counts >= 5)[0])}
    size = len(languages)
    model = LanguageModel(languages, lexicon, np.zeros((BUCKETS + len(lexicon), size)), np.zeros((size, size)), *familiar(texts, languages))
    if not stream or size < 2:
        return model
    ids, truth = ids.reshape(n_rows, span), truth[: n_rows * span].reshape(n_rows, span)
    owner, feature = word_features([str(word) for word in types], lexicon)
    used, feature = np.unique(feature, return_inverse=True)
    weights = np.zeros((len(used), size))
    gold = np.zeros((len(types), size))
    np.add.at(gold, (ids, truth), 1)
    gold_steps = np.zeros((size, size))
    np.add.at(gold_steps, (truth[:, :-1], truth[:, 1:]), 1)
    parameters = [weights, model.transitions]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
    for turn in range(1, rounds + 1):
        scores = np.stack([np.bincount(owner, column[feature], len(types)) for column in weights.T], axis=1)
        emitted = np.exp(scores - scores.max(1, keepdims=True))[ids]
        step = np.exp(model.transitions)
        forward, back = np.empty_like(emitted), np.ones((n_rows, size))
        for t in range(span):
            state = (forward[:, t - 1] @ step if t else 1.0) * emitted[:, t]
            forward[:, t] = state / state.sum(1, keepdims=True)
        expected, steps = np.zeros((len(types), size)), np.zeros((size, size))
        posterior = np.empty_like(emitted)
        for t in range(span - 1, -1, -1):
            both = forward[:, t] * back
            posterior[:, t] = both / both.sum(1, keepdims=True)
            ahead = emitted[:, t] * back
            if t:
                pair = forward[:, t - 1, :, None] * step * ahead[:, None, :]
                steps += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
            back = ahead @ step.T
            back /= back.sum(1, keepdims=True)
        for label in range(size):
            expected[:, label] = np.bincount(ids.ravel(), posterior[:, :, label].ravel(), len(types))
        gap = gold - expected
        slopes = [
            np.stack([np.bincount(feature, column[owner], len(used)) for column in gap.T], axis=1) - 0.5 * weights,
            gold_steps - steps - 0.5 * model.transitions,
        ]
        for parameter, slope, (mean, square) in zip(parameters, slopes, moments, strict=True):  # Adam steps
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            parameter += 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    model.weights[used] = weights
    return model


def training_sample(docs: DataFrame, per_language: int, chars: int) -> list[tuple[str, str]]:
    """About ``per_language`` labelled texts of each language, one stretch of at most ``chars`` characters of each."""
    labelled = docs.select("lang", "text", F.xxhash64("text", "doc_id").alias("draw")).filter("lang IS NOT NULL AND text IS NOT NULL")
    rates = labelled.groupBy("lang").agg((F.lit(per_language) / F.count(F.lit(1))).alias("rate"))
    start = F.pmod(F.col("draw"), F.greatest(F.lit(1), F.length("text") - chars)).cast("int") + 1
    drawn = labelled.join(F.broadcast(rates), "lang").filter(F.pmod("draw", F.lit(1_000_003)) < F.col("rate") * 1_000_003)
    return sorted((row.lang, row.text) for row in drawn.select("lang", F.substr("text", start, F.lit(chars)).alias("text")).collect())


def _stretches(text: str) -> Iterator[str]:
    """Cut a text into stretches of about ``STRETCH`` characters, at a space or line end where there is one."""
    start = 0
    while len(text) - start > STRETCH:
        end = max(text.rfind(space, start + 1, start + STRETCH) for space in " \n")
        end = end if end > start else start + STRETCH
        yield text[start:end]
        start = end
    yield text[start:]


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    index: defaultdict = defaultdict(int)
    table: list[np.ndarray] = []
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        lengths = np.array([len(text.as_py() or "") for text in texts])
        total = np.zeros((len(texts), len(model.languages) + 1))
        part: list[tuple[int, str]] = []
        held = 0
        for i in [*np.argsort(-lengths, kind="stable"), None]:
            for piece in _stretches(texts[int(i)].as_py() or "") if i is not None else [None]:
                if part and (piece is None or held + len(piece) > BATCH_CHARS):
                    np.add.at(total, [row for row, _ in part], model._label([text for _, text in part], index, table))
                    part, held = [], 0
                    if len(index) > MEMORY:
                        index.clear()
                        table.clear()
                if piece is not None:
                    part.append((int(i), piece))
                    held += len(piece)
        total, known = total[:, :-1], total[:, -1]
        words, usual = total.sum(1), total @ model.usual
        fit = np.where(words > 0, np.where(usual > 0, known / np.maximum(usual, 1e-9), 1), 0).clip(0, 1)
        best = total.argmax(1) if model.languages else np.zeros(len(texts), np.int64)
        names = [model.languages[b] if n > 0 else UNKNOWN for b, n in zip(best, words, strict=True)]
        score = np.where(words > 0, total.max(1, initial=0) / np.maximum(words, 1e-9), 0).clip(0, 1)
        kept = [batch.column(i) for i in range(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(score), pa.array(fit)], [*batch.schema.names[:-1], "lang_pred", "score", "fit"])


def identify_languages(
    docs: DataFrame, learn_from: Column | None = None, per_language: int = 500, sample_chars: int = 800
) -> DataFrame:
    """Predict the language of every whole text, learning from the rows that have a language.

    ``docs`` needs ``doc_id, text, lang``; other columns are ignored. ``learn_from`` narrows the rows to learn from.
    The field is fitted to about ``per_language`` texts of each language, ``sample_chars`` characters of each; only
    the text enters a prediction. A text that is null or has no letter is ``und`` with score 0, and so is every text
    when no row has a language. The score is the share of the text's words in the predicted language.

    ``fit`` tells how well the words suit the learned languages, however many of them the text mixes: the n-grams known
    from learning, compared with what new text in the same languages has. It is near 1 for language and low for noise.

    Returns ``doc_id, text_key`` (hash of the text), ``lang_pred, score, fit``.
    """
    labelled = docs.filter(learn_from) if learn_from is not None else docs
    model = train(training_sample(labelled, per_language, sample_chars))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_in_python(docs).select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        partial(_predict, model=model), f"doc_id {kind}, text_key bigint, lang_pred string, score double, fit double"
    )
