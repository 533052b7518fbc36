"""Toxicity scores from a support vector machine on a string kernel.

The kernel compares two words by the letter sequences that they share, gaps allowed at a
price, so that it also recognises insults with letters put in between or new endings.
A Nystroem map over some hundred landmark words turns the kernel machine into a linear
one.  Labels mark whole documents; a sentence, and so a document, is as toxic as its most
toxic word, and training looks for the words that explain the labels.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sequences of four letters that span up to seven, each letter spanned at a price.
GAPS = [g for g in product(range(1, 5), repeat=3) if sum(g) < 7]
DECAY = 0.7
LONGEST = 20  # longer words are scored in overlapping pieces

#: Sequences are counted in hashed slots.
SLOT_BITS = 20

#: Bounds of what the model is fitted on: labelled documents of each label, and words.
TRAIN_DOCS = 1500
LANDMARKS = 200
CLEAN_WORDS = 12_000
ROUNDS = 3

_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
#: Words written letter by letter, as in "i d i o t".
_SPELT = re.compile(r"(?<!\w)(?:\w[ .*_-]){3,}\w(?!\w)")


def tokens(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, with spelt-out words put together."""
    if not text:
        return set()
    text = text.lower()
    found = set(text.split())
    found.update(re.sub(r"[ .*_-]", "", m) for m in _SPELT.findall(text))
    return found


def pieces(token: str) -> list[str]:
    """What is compared of a word: its letters, marked at both ends.

    Words of over ``LONGEST`` letters give overlapping pieces, so nothing is left out.
    """
    word = token if token.isalpha() else _EDGE.sub("", token)
    if not word:
        return []
    word = f"^{word}$"
    if len(word) <= LONGEST + 2:
        return [word]
    return [word[i : i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2)]


def sequences(words: list[str]) -> Iterator[tuple[np.ndarray, float]]:
    """For each pattern of gaps: the slots of all words' sequences, and their weight.

    Slots are rows of equal length; 0 stands for no sequence.
    """
    width = max(map(len, words))
    letters = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    for gaps in GAPS:
        at = np.cumsum((0, *gaps))
        places = width - at[-1]
        if places <= 0:
            continue
        code = np.zeros((len(words), places), np.uint32)
        for start in at:
            code = (code + letters[:, start : start + places]) * np.uint32(0x9E3779B1)
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA77)
        slot = (code >> np.uint32(32 - SLOT_BITS)) | np.uint32(1)
        yield slot * (letters[:, at[-1] :] != 0), DECAY ** int(at[-1] + 1)


def _length_norm(length: int) -> float:
    """Norm of a word of distinct letters, which depends on its length only."""
    total = sum(max(0, length - sum(g)) * DECAY ** (2 * (sum(g) + 1)) for g in GAPS)
    return max(total, DECAY**8) ** 0.5


_LENGTH_NORMS = np.array([_length_norm(n) for n in range(LONGEST + 3)])


def _in_blocks(words: list[str]) -> Iterator[np.ndarray]:
    """Indices of words in blocks of similar length."""
    order = np.argsort(np.fromiter(map(len, words), int, len(words)), kind="stable")
    for start in range(0, len(words), 2048):
        yield order[start : start + 2048]


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The kernel of each word with each landmark, about 1 for equal words."""
    held: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(len(landmarks)))
    for column, mark in enumerate(landmarks):
        for slots, weight in sequences([mark]):
            for slot in slots[0]:
                held[int(slot)][column] += weight / _LENGTH_NORMS[len(mark)]
    held.pop(0, None)
    place = np.zeros(1 << SLOT_BITS, np.int32)
    place[list(held)] = np.arange(1, len(held) + 1)
    rows = np.vstack([np.zeros(len(landmarks)), *held.values()])
    out = np.zeros((len(words), len(landmarks)))
    for at in _in_blocks(words):
        block = [words[i] for i in at]
        part = np.zeros((len(block), len(landmarks)))
        for slots, weight in sequences(block):
            found = place[slots]
            word, column = np.nonzero(found)
            np.add.at(part, word, rows[found[word, column]] * weight)
        out[at] = part / _LENGTH_NORMS[[len(w) for w in block], None]
    return out


@dataclass
class ToxicityModel:
    """Landmarks with their weights, and the logistic curve from margins to scores.

    ``table`` holds the same machine summed up by sequence, so that scoring a word takes
    one look-up for each of its sequences, whatever the number of landmarks.
    """

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    table: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.table = np.zeros(1 << SLOT_BITS, np.float32)
        for mark, alpha in zip(self.landmarks, self.weights):
            for slots, weight in sequences([mark]):
                np.add.at(self.table, slots[0], alpha * weight / _LENGTH_NORMS[len(mark)])
        self.table[0] = 0

    def piece_margins(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words))
        for at in _in_blocks(words):
            block = [words[i] for i in at]
            part = sum((self.table[slots].sum(axis=1) * w for slots, w in sequences(block)), np.zeros(len(block)))
            total[at] = part / _LENGTH_NORMS[[len(w) for w in block]]
        return total + self.bias

    def margins(self, tokens: list[str]) -> np.ndarray:
        """The margin of each word; of a long one, its highest piece's."""
        split = [pieces(t) for t in tokens]
        owner = np.repeat(np.arange(len(tokens)), [len(p) for p in split])
        out = np.full(len(tokens), -np.inf)
        np.maximum.at(out, owner, self.piece_margins([p for found in split for p in found]))
        return np.where(np.isfinite(out), out, self.bias)

    def score(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _minimised(loss: Callable, at: np.ndarray, steps: int = 50) -> np.ndarray:
    """The minimum of a convex function by Newton steps, each shortened until it helps.

    ``loss`` returns the value, the slope and the curvature at a point.
    """
    value, slope, curvature = loss(at)
    for _ in range(steps):
        step = np.linalg.solve(curvature, slope)
        size = 1.0
        while (new := loss(at - size * step))[0] > value - 1e-4 * size * (slope @ step):
            size /= 2
            if size < 1e-6:
                return at
        gain, at = value - new[0], at - size * step
        value, slope, curvature = new
        if gain < 1e-7 * abs(value):
            break
    return at


def _linear_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights and bias of a support vector machine with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6

    def loss(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        short = np.maximum(0, 1 - y * (x @ w))
        active = short > 0
        a, pull = x[active] * weight[active, None], (weight * short * y)[active]
        value = 0.5 * (ridge * w) @ w + 0.5 * weight @ short**2
        return value, ridge * w - x[active].T @ pull, np.diag(ridge) + a.T @ x[active]

    return _minimised(loss, np.zeros(x.shape[1]))


def _evidence(words: list[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """How many more toxic documents than expected hold a word or one that starts like it.

    Beginnings of four letters and more count too, so that insults in many forms stand out.
    """

    def beginnings(word: str) -> list[str]:
        return [word[:n] for n in range(min(5, len(word)), len(word) + 1)]

    bad, clean = Counter(), Counter()
    for found, label in sorted(zip(words, toxic), key=lambda row: not row[1]):
        runs = set().union(*map(beginnings, found))
        # Toxic documents come first, so other beginnings need no count.
        (bad if label else clean).update(runs if label else runs & bad.keys())
    share = toxic.sum() / (~toxic).sum()
    lead = {r: n - 3 * share * clean[r] - 3 * (clean[r] > 0) for r, n in bad.items()}
    clean.clear()
    return {w: max(map(lead.__getitem__, beginnings(w))) for found, label in zip(words, toxic) if label for w in found}


def fit(documents: list[set[str]], toxic: np.ndarray) -> ToxicityModel:
    """Fits the machine on the words of labelled documents.

    Words with at least half the evidence of a toxic document's best one explain it and
    are toxic; words of clean documents are clean.  Of those, the most common ones and a
    uniform draw are used, and in later rounds the ones taken for toxic so far.
    """
    toxic = np.asarray(toxic, bool)
    words = [{p for token in found for p in pieces(token)} for found in documents]
    share = toxic.mean() if len(toxic) else 0.0
    even = ToxicityModel([], np.zeros(0), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    if share in (0.0, 1.0):
        return even
    clean = Counter(w for found, label in zip(words, toxic) if not label for w in sorted(found))
    evidence = _evidence(words, toxic)
    bad: Counter = Counter()
    for found in (f for f, label in zip(words, toxic) if label and f):
        best = max(map(evidence.__getitem__, found))
        bad.update(w for w in sorted(found) if w not in clean and evidence[w] >= max(2.5, best / 2))
    if not bad or not clean:
        return even

    random = np.random.default_rng(0)
    harmless = [w for w, _ in clean.most_common()]
    drawn = harmless[: CLEAN_WORDS // 2]
    rest = harmless[CLEAN_WORDS // 2 :]
    drawn += [rest[i] for i in random.permutation(len(rest))[: CLEAN_WORDS // 2]]
    landmarks = [w for w, _ in bad.most_common(LANDMARKS // 2)]
    landmarks += drawn[: LANDMARKS - len(landmarks)]
    values, vectors = np.linalg.eigh(similarities(landmarks, landmarks))
    usable = values > 1e-4
    to_features = vectors[:, usable] / np.sqrt(values[usable])

    positive = similarities(list(bad), landmarks) @ to_features
    negative = similarities(drawn, landmarks) @ to_features
    count = np.array(list(bad.values()), float)
    for _ in range(ROUNDS):
        x = np.vstack([positive, negative])
        y = np.concatenate([np.ones(len(positive)), -np.ones(len(negative))])
        weight = np.concatenate([count * 0.5 * len(negative) / count.sum(), np.ones(len(negative))])
        w = _linear_svm(x, y, weight, 0.1)
        model = ToxicityModel(landmarks, to_features @ w[:-1], float(w[-1]))
        margins = model.piece_margins(harmless)
        wrong = [harmless[i] for i in np.argsort(-margins, kind="stable")[: CLEAN_WORDS // 10]]
        negative = np.vstack([negative, similarities(wrong, landmarks) @ to_features])
    return _calibrated(model, documents, toxic)


def _calibrated(model: ToxicityModel, words: list[set[str]], toxic: np.ndarray) -> ToxicityModel:
    """Puts the logistic curve through the documents' highest margins."""
    distinct = sorted(set().union(*words))
    margin = dict(zip(distinct, model.margins(distinct)))
    top = np.array([max((margin[w] for w in found), default=model.bias) for found in words])
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x = np.column_stack([top, np.ones(len(top))])

    def loss(curve: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = x @ curve
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        value = (np.logaddexp(0, z) - target * z).sum() + 5e-4 * curve @ curve
        return value, x.T @ (p - target) + 1e-3 * curve, (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)

    curve = _minimised(loss, np.zeros(2))
    model.slope, model.shift = float(curve[0]), float(curve[1])
    return model


def _token_column(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(tokens(t)) for t in texts])


def train(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """A model from labelled documents; rows without an id, text or label are left out.

    Up to ``TRAIN_DOCS`` documents of each label are used, the least by a hash of their id.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"), (F.col(label) == 1).alias("toxic")
    )
    order = [F.xxhash64("id"), "id"]
    drawn = known.filter("toxic").orderBy(*order).limit(TRAIN_DOCS).union(
        known.filter("not toxic").orderBy(*order).limit(TRAIN_DOCS)
    )
    split = F.pandas_udf(_token_column, "array<string>")
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("text is not null")
    # The sample has a fixed bound, so it can go to every task, and its words into one.
    rows = source.join(F.broadcast(drawn), "id").select("id", "toxic", split("text").alias("tokens")).repartition(1)

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [(doc, set(words), marked) for batch in batches for doc, words, marked in zip(batch["id"], batch["tokens"], batch["toxic"])]
        found.sort(key=lambda row: row[0])
        model = fit([words for _, words, _ in found], np.array([marked for _, _, marked in found], bool))
        parts = (model.landmarks, model.weights, model.bias, model.slope, model.shift)
        yield pd.DataFrame([parts], columns=["landmarks", "weights", "bias", "slope", "shift"])

    # Only the landmarks and their weights come back.
    model = rows.mapInPandas(fitted, "landmarks array<string>, weights array<double>, bias double, slope double, shift double").first()
    return ToxicityModel(*model) if model else fit([], np.zeros(0, bool))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1; texts without words, and null, get the lowest."""

    @F.pandas_udf("double")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        margins: dict[str, float] = {}
        for texts in batches:
            top = np.full(len(texts), model.bias)
            for start in range(0, len(texts), 256):
                found = [tokens(t) for t in texts[start : start + 256]]
                if len(margins) > 1_000_000:
                    margins.clear()
                new = list(set().union(*found).difference(margins))
                margins.update(zip(new, model.margins(new).tolist()))
                top[start : start + 256] = [max(map(margins.__getitem__, f), default=model.bias) for f in found]
            yield pd.Series(model.score(top))

    return column(text)
