"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts the class of each word from the two before it.  Frequent words are
classes of their own; all others share classes by their last two bytes.  Within a shared
class, every word of the training texts has a vector of its own, which tells after which
classes it is used.  So every word has a probability, and the probabilities of all words
add up to one.  As context, words of a shared class count alike.

The network is trained with noise-contrastive estimation, which needs no normaliser, over
all training texts: it starts from a small sample, every task goes on with its share of
the texts, and the results are averaged.  For scoring, the normaliser of each pair of
classes is worked out once with matrix products.

Word counts cover the whole corpus.  A word that makes up at least one in 65,536 words
is kept in a dictionary for the tasks, which can hold no more than 65,536 words.  The uses
of the other words are brought together by word, where each gets its count and its vector,
and what they add goes back to the documents; so their number is free to grow with the
corpus.

Texts are split into words twice: to count them, and to train on them.  The second time
their words are stored as numbers, from which the documents are scored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.text import lower_words
from ratingscope.session import materialize

TOP_WORDS = 448
ENDINGS = 64
CLASSES = TOP_WORDS + ENDINGS
START = CLASSES  # the class before the first word
DIMENSIONS = 32
DICTIONARY = 1 << 16

#: Training: documents of the starting sample, passes over it, and noise words a batch.
START_DOCS = 2000
START_PASSES = 4
BATCH = 2048
NOISE = 64

#: Word vectors: steps of their fit, and uses that hold a vector back towards zero.
FIT_STEPS = 8
PRIOR_USES = 1.0

#: Words with no more uses share their vector with all words used after the same classes.
FEW_USES = 2

#: A use of a word outside the dictionary: the row of its document, the class before it,
#: and whether the model learns from the document.
_USE = np.dtype([("row", "<i8"), ("before", "<u2"), ("learnt", "?")])

#: How often a dictionary word is used after a class.
_AFTER = np.dtype([("before", "<u2"), ("uses", "<u4")])

#: The end of a text counts as a word; no other word is empty.
END = b""


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word counts of a task's texts, handed on whenever the dictionary grows large."""
    learnt, held = Counter(), Counter()

    def rows() -> pd.DataFrame:
        words = [*learnt, *held]
        uses = np.zeros((2, len(words)), np.int64)
        uses[0, : len(learnt)], uses[1, len(learnt) :] = list(learnt.values()), list(held.values())
        return pd.DataFrame({"word": words, "learnt": uses[0], "held": uses[1]})

    for batch in batches:
        for text, held_out in zip(batch["text"], batch["held_out"]):
            counter = held if held_out else learnt
            counter.update(lower_words(text))
            counter[END] += 1
            if len(learnt) + len(held) > 400_000:
                yield rows()
                learnt.clear()
                held.clear()
    yield rows()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, learnt, held``: uses of each word in training texts and in the others."""
    return (
        docs.select("text", "held_out")
        .mapInPandas(_counts, "word binary, learnt long, held long")
        .groupBy("word")
        .agg(F.sum("learnt").alias("learnt"), F.sum("held").alias("held"))
    )


def classes_of(words: list[bytes], top: dict[bytes, int]) -> list[int]:
    """The class of each word: its own, or that of its ending."""
    get = top.get
    return [c if (c := get(w)) is not None else TOP_WORDS + crc32(w[-2:]) % ENDINGS for w in words]


@dataclass
class Network:
    """Word vectors, one matrix for each place before the word, and biases."""

    vectors: np.ndarray  # classes and START
    before: np.ndarray  # 2 x dimensions x dimensions
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, shares: np.ndarray) -> Network:
        random = np.random.default_rng(1)
        vectors = (random.standard_normal((2 * CLASSES + 1, DIMENSIONS)) * 0.1).astype(np.float32)
        eye = np.stack([np.eye(DIMENSIONS, dtype=np.float32)] * 2)
        return cls(vectors[: CLASSES + 1], eye, vectors[CLASSES + 1 :], np.log(shares).astype(np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.before, self.outputs, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def filled(self, values: np.ndarray) -> Network:
        parts, at = [], 0
        for part in self.parts():
            parts.append(np.asarray(values[at : at + part.size], np.float32).reshape(part.shape))
            at += part.size
        return Network(*parts)

    def normalisers(self) -> np.ndarray:
        """The logarithm of the sum over all classes for each pair of classes before."""
        out = np.empty((CLASSES + 1, CLASSES + 1), np.float32)
        first, second = self.vectors @ self.before[0], self.vectors @ self.before[1]
        for a in range(CLASSES + 1):
            score = (first[a] + second) @ self.outputs.T + self.bias
            top = score.max(axis=1)
            out[a] = top + np.log(np.exp(score - top[:, None]).sum(axis=1))
        return out


def _summed(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Rows added up by index."""
    order = np.argsort(at.astype(np.int16), kind="stable")
    placed = at[order]
    starts = np.flatnonzero(np.diff(placed, prepend=-1))
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[placed[starts]] = np.add.reduceat(rows[order], starts, axis=0)
    return out


def _blocks(rows: np.ndarray) -> list[np.ndarray]:
    """Blocks of rows whose matrix products are too small for further threads.

    Threads beyond the task's own would wait for each other most of the time.
    """
    whole = len(rows) // 128 * 128
    return [rows[:whole].reshape(-1, 128, rows.shape[1]), rows[None, whole:]]


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.concatenate([(part @ right).reshape(-1, right.shape[1]) for part in _blocks(left)])


def _product_over_rows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right``."""
    return sum((a.transpose(0, 2, 1) @ b).sum(axis=0) for a, b in zip(_blocks(left), _blocks(right)))


def _probability(logit: np.ndarray) -> np.ndarray:
    """The logistic function, from the hyperbolic tangent, which numpy works out fastest."""
    return np.tanh(logit / 2) / 2 + np.float32(0.5)


class Trainer:
    """Noise-contrastive estimation with adaptive steps.

    Each batch tells its words from ``NOISE`` words drawn by frequency, which all words of
    the batch share, so that the work is matrix products.
    """

    def __init__(self, network: Network, shares: np.ndarray, rate: float, seed: int) -> None:
        self.net, self.shares, self.rate = network, shares.astype(np.float32), rate
        self.random = np.random.default_rng(seed)
        self.squares = [np.full_like(p, 1e-6) for p in network.parts()]
        self.cumulative = np.cumsum(shares) / shares.sum()

    def step(self, last2: np.ndarray, last1: np.ndarray, word: np.ndarray) -> None:
        net, n = self.net, len(word)
        noise = np.minimum(np.searchsorted(self.cumulative, self.random.random(NOISE)), CLASSES - 1)
        # What a class before the word adds to the context is the same wherever it stands.
        first, second = (_product(net.vectors, m) for m in net.before)
        context, target = first[last2] + second[last1], net.outputs[word]
        offset = net.bias - np.log(NOISE * self.shares)
        true = np.einsum("ij,ij->i", context, target) + offset[word]
        up = 1 - _probability(true)
        drawn = net.outputs[noise]
        across = np.ascontiguousarray(drawn.T)
        down = -_probability(_product(context, across) + offset[noise])
        outputs = _summed(up[:, None] * context, word, CLASSES)
        np.add.at(outputs, noise, _product_over_rows(down, context))
        bias = np.bincount(word, up, CLASSES)
        np.add.at(bias, noise, down.sum(axis=0))
        to_context = up[:, None] * target
        to_context += _product(down, drawn)
        by_class = [_summed(to_context, last, CLASSES + 1) for last in (last2, last1)]
        vectors = sum(_product(total, m.T) for total, m in zip(by_class, net.before))
        before = np.stack([_product_over_rows(net.vectors, total) for total in by_class])
        for part, square, slope in zip(net.parts(), self.squares, (vectors, before, outputs, bias)):
            slope = (slope / n).astype(np.float32)
            square += slope * slope
            part += self.rate * slope / np.sqrt(square)

    def learn(self, words: np.ndarray) -> None:
        """One pass over class numbers in which START comes before each text."""
        self.learn_after(*contexts(words))

    def learn_after(self, last2: np.ndarray, last1: np.ndarray, word: np.ndarray) -> None:
        """One pass over words with the two classes before each."""
        order = self.random.permutation(len(word))
        for start in range(0, len(order), BATCH):
            at = order[start : start + BATCH]
            self.step(last2[at], last1[at], word[at])


def contexts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word with the two before it; START stands for what lies before a text."""
    last1 = np.concatenate([[START], words[:-1]])
    last2 = np.where(last1 == START, START, np.concatenate([[START, START], words[:-2]])[: len(words)])
    real = words != START
    return last2[real], last1[real], words[real]


@dataclass
class Dictionary:
    """Frequent words, the end of a text first, with their training uses and classes.

    Every word has a code: its place here, or one after these places that tells its class.
    """

    place: dict[bytes, int]
    uses: np.ndarray
    classes: np.ndarray  # of each code

    @classmethod
    def of(cls, uses: dict[bytes, int], top: dict[bytes, int]) -> Dictionary:
        place = {w: i for i, w in enumerate([END, *(w for w in uses if w != END)])}
        classes = np.append(np.array(classes_of(list(place), top), np.int64), TOP_WORDS + np.arange(ENDINGS))
        return cls(place, np.array([uses.get(w, 0) for w in place], float), classes)

    def code_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.classes))

    def coded(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Codes of all words in a row, an end after each text, and the number of words a text.

        Also the words outside the dictionary, after where they stand.
        """
        words: list[bytes] = []
        sizes = []
        for text in texts:
            found = lower_words(text)
            words += found
            words.append(END)
            sizes.append(len(found) + 1)
        codes = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(codes < 0)
        rare_words = [words[i] for i in rare.tolist()]
        codes[rare] = np.array(classes_of(rare_words, {}), np.int64) + (len(self.place) - TOP_WORDS)
        return codes, np.array(sizes, np.int64), rare, rare_words

    def sequence(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The classes of coded words with START before each text."""
        return np.insert(self.classes[codes], np.cumsum(sizes) - sizes, START)


class WordUses:
    """The uses of words in shared classes, as a task meets them."""

    def __init__(self) -> None:
        self.place: defaultdict[bytes, int] = defaultdict()
        self.place.default_factory = self.place.__len__
        self.rare: list[tuple[np.ndarray, np.ndarray]] = []
        self.frequent: list[np.ndarray] = []

    def add_rare(self, words: list[bytes], row: np.ndarray, before: np.ndarray, learnt: bool) -> None:
        uses = np.empty(len(words), _USE)
        uses["row"], uses["before"], uses["learnt"] = row, before, learnt
        self.rare.append((np.fromiter(map(self.place.__getitem__, words), np.int32, len(words)), uses))

    def add_frequent(self, place: np.ndarray, before: np.ndarray) -> None:
        self.frequent.append((place * (CLASSES + 1) + before).astype(np.int32))

    def large(self) -> bool:
        return len(self.place) > 400_000 or len(self.rare) > 200

    def rows(self) -> Iterator[pd.DataFrame]:
        """One row a word: its uses, or for a dictionary word how often it follows each class."""
        if self.rare:
            at, uses = (np.concatenate(column) for column in zip(*self.rare))
            words = list(self.place)
            spans = _spans(uses[np.argsort(at, kind="stable")], np.bincount(at, minlength=len(words)))
            for start in range(0, len(words), 50_000):
                yield pd.DataFrame({"word": words[start : start + 50_000], "data": spans[start : start + 50_000]})
        if self.frequent:
            cells, times = np.unique(np.concatenate(self.frequent), return_counts=True)
            after = np.empty(len(cells), _AFTER)
            after["before"], after["uses"] = cells % (CLASSES + 1), times
            place, sizes = np.unique(cells // (CLASSES + 1), return_counts=True)
            yield pd.DataFrame({"place": place, "data": _spans(after, sizes)})
        self.place.clear()
        self.rare.clear()
        self.frequent.clear()


def _spans(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The bytes of consecutive stretches of an array."""
    packed, ends = values.tobytes(), (np.cumsum(sizes) * values.itemsize).tolist()
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


def weighted_sum(rows: Iterator[tuple[bytes, float]], kind: type) -> tuple[np.ndarray | float, float]:
    """Stored weights times the words they were learnt from, added up, and these words."""
    total, seen = 0.0, 0.0
    for weights, words in rows:
        total = total + np.frombuffer(weights, kind).astype(float) * words
        seen += words
    return total, seen


def starting_sample(learnt: DataFrame, size: int) -> pd.Series:
    """Texts of the documents whose ids have the lowest hashes; ``size`` counts all documents.

    Hashes are spread evenly, so twice as many documents as needed lie below the bound, and
    no task hands on a whole sample of its own.
    """
    place = F.xxhash64("id")
    near = learnt.filter(place <= int(min(2 * START_DOCS / max(size, 1), 1) * (2**64 - 2**12)) - 2**63)
    for docs in (near, learnt):
        sample = docs.orderBy(place, "id").limit(START_DOCS).select("text").toPandas()["text"]
        if len(sample) >= min(START_DOCS, size):
            break
    return sample


def train(docs: DataFrame, words: Dictionary, shares: np.ndarray) -> tuple[Network, DataFrame]:
    """A network trained on every document that is not held out, and what scoring needs.

    The same pass over the texts stores a row for each document (``row, id, held_out`` and
    its codes as ``data``), and the uses of words in shared classes (see ``WordUses``).
    """
    sample = starting_sample(docs.filter("not held_out"), int(words.uses[0]))
    network = Network.initial(shares)
    start = Trainer(network, shares, 0.1, 0)
    if len(sample):
        sequence = words.sequence(*words.coded(sample)[:2])
        for _ in range(START_PASSES):
            start.learn(sequence)
    shared = docs.sparkSession.sparkContext.broadcast((words, start.squares))

    def go_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, squares = shared.value
        trainer, seen, uses = Trainer(network.filled(network.flat()), shares, 0.02, 1), 0, WordUses()
        trainer.squares = [s.copy() for s in squares]

        def whole(rows: pd.DataFrame) -> pd.DataFrame:
            return rows.assign(**{c: None for c in ("row", "id", "held_out", "word", "place", "seen") if c not in rows})

        for batch in batches:
            held_out = batch["held_out"].to_numpy(bool)
            for learnt, part in ((True, batch[~held_out]), (False, batch[held_out])):
                for at in range(0, len(part), 500):
                    block = part.iloc[at : at + 500]
                    codes, sizes, rare, rare_words = words.coded(block["text"])
                    sequence = words.sequence(codes, sizes)
                    last2, last1, word = contexts(sequence)
                    if learnt:
                        trainer.learn_after(last2, last1, word)
                        seen += len(sequence)
                        fitted = np.flatnonzero((word >= TOP_WORDS) & (codes < len(words.place)))
                        uses.add_frequent(codes[fitted], last1[fitted])
                    uses.add_rare(rare_words, np.repeat(block["row"].to_numpy(), sizes)[rare], last1[rare], learnt)
                    stored = block[["row", "id", "held_out"]].assign(data=_spans(codes.astype(words.code_type()), sizes))
                    yield whole(stored)
                    if uses.large():
                        yield from map(whole, uses.rows())
        yield from map(whole, uses.rows())
        if seen:
            yield whole(pd.DataFrame({"data": [trainer.net.flat().tobytes()], "seen": [float(seen)]}))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = weighted_sum((row for batch in batches for row in zip(batch["data"], batch["seen"])), np.float32)
        if seen:
            yield pd.DataFrame({"mean": [(total / seen).tobytes()], "seen": [seen]})

    id_type = docs.schema["id"].dataType.simpleString()
    # Stored, so that documents and uses have the same row numbers.
    passed = materialize(
        docs.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
            go_on, f"row long, id {id_type}, held_out boolean, word binary, place int, data binary, seen double"
        )
    )
    # Averaged in tasks first: there are as many networks as tasks.
    weights = passed.filter("seen is not null").select("data", "seen").repartition(F.xxhash64("data"))
    means = weights.mapInPandas(add, "mean binary, seen double").toPandas()
    total, seen = weighted_sum(zip(means["mean"], means["seen"]), np.float64)
    return (network.filled(total / seen) if seen else network), passed


def context_features(network: Network, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A unit vector for each class before a word, and how often the class is there.

    What the network adds to the context for a class is spread evenly over all directions.
    """
    often = np.append(shares, shares[0])  # as many texts start as end
    often = often / often.sum()
    added = (network.vectors @ network.before[1]).astype(float)
    added -= often @ added
    values, directions = np.linalg.eigh((added * often[:, None]).T @ added)
    spread = added @ directions / np.sqrt(np.maximum(values, 0) + 1e-3 * values.max() + 1e-12)
    length = np.linalg.norm(spread, axis=1, keepdims=True)
    return (spread / np.maximum(length, 1e-9)).astype(np.float32), often.astype(np.float32)


def feature_sums(after: DataFrame, features: np.ndarray, size: int) -> np.ndarray:
    """The features before all training uses of each dictionary word, added up."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, DIMENSIONS))
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                found = np.frombuffer(b"".join(part["data"]), _AFTER)
                sizes = part["data"].str.len().to_numpy() // _AFTER.itemsize
                sums = np.add.reduceat(features[found["before"]] * found["uses"][:, None], np.cumsum(sizes) - sizes, axis=0)
                np.add.at(total, part["place"].to_numpy(), sums)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "value": total.ravel()[at]})

    return _added_up(after.select("place", "data").mapInPandas(add, "at int, value double"), (size, DIMENSIONS))


def _added_up(cells: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """A matrix from the parts of its cells that the tasks found."""
    out = np.zeros(shape)
    rows = cells.groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out.ravel()[rows["at"]] = rows["value"]
    return out


def fitted_vectors(sums: np.ndarray, uses: np.ndarray, features: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Vectors of words, and an offset each, from the features before their uses.

    A word is used after class a in proportion to ``often[a] * exp(vector . features[a] +
    offset)``, and the offset makes these shares add up to one.  Features have length one
    at most, so every step raises the likelihood.
    """
    uses = uses.astype(np.float32)[:, None]
    vectors = np.zeros_like(sums)
    for _ in range(FIT_STEPS):
        share = np.exp(vectors @ features.T) * often
        mean = share @ features / share.sum(axis=1, keepdims=True)
        vectors += (sums - uses * mean - PRIOR_USES * vectors) / (uses + PRIOR_USES)
    offset = -np.log(np.exp(vectors @ features.T) @ often)
    return np.column_stack([vectors, offset]).astype(np.float32)


def weights_by_class(member: np.ndarray, uses: np.ndarray, vectors: np.ndarray, features: np.ndarray) -> np.ndarray:
    """What words weigh together after each class; ``member`` counts them by shared class."""
    return member @ ((uses.astype(np.float32)[:, None] + 0.5) * np.exp(vectors[:, :-1] @ features.T + vectors[:, -1:]))


def class_sums(vectors: DataFrame, features: np.ndarray, often: np.ndarray) -> np.ndarray:
    """What the words of each shared class weigh together after each class.

    Every class has room for one unseen word, which weighs 0.5 everywhere.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((ENDINGS, len(often)))
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.iloc[start : start + 2048]
                member = np.zeros((ENDINGS, len(part)), np.float32)
                member[np.array(classes_of(list(part["word"]), {})) - TOP_WORDS, np.arange(len(part))] = 1
                found = np.frombuffer(b"".join(part["vector"]), np.float32).reshape(len(part), -1)
                total += weights_by_class(member, part["learnt"].to_numpy(), found, features)
        yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    return 0.5 + _added_up(vectors.mapInPandas(add, "at int, value double"), (ENDINGS, len(often)))


def rare_words(uses: DataFrame, features: np.ndarray, often: np.ndarray) -> DataFrame:
    """What the words outside the dictionary add to documents and to the sums of classes.

    Rows with a ``row`` belong to a document; those with ``at`` hold a cell of what the
    words of each shared class weigh together after each class.
    """
    wide = np.column_stack([features, np.ones(len(features), np.float32)])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((ENDINGS, len(wide)))
        for batch in batches:
            lists = [b"".join(parts) for parts in batch["parts"]]
            found = np.frombuffer(b"".join(lists), _USE)
            word = np.repeat(np.arange(len(lists)), [len(u) // _USE.itemsize for u in lists])
            learnt = np.bincount(word[found["learnt"]], minlength=len(lists))
            vectors = np.zeros((len(lists), DIMENSIONS + 1), np.float32)
            known = np.flatnonzero(learnt)
            if len(known):
                before, times = found["before"][found["learnt"]], learnt[known]
                starts = np.cumsum(times) - times
                # Most words have few uses, and many of these the same ones: each case is fitted once.
                low, high = (f.reduceat(before, starts).astype(np.int64) for f in (np.minimum, np.maximum))
                case = np.where(times <= FEW_USES, (times * len(wide) + low) * len(wide) + high, -1 - known)
                _, first, same = np.unique(case, return_index=True, return_inverse=True)
                sums = np.add.reduceat(features[before], starts, axis=0)
                shared = np.array(classes_of(list(batch["word"]), {}))[known] - TOP_WORDS
                member = np.bincount(shared * len(first) + same, minlength=ENDINGS * len(first)).reshape(ENDINGS, -1).astype(np.float32)
                fitted = np.empty((len(first), DIMENSIONS + 1), np.float32)
                for start in range(0, len(first), 1024):
                    part = slice(start, start + 1024)
                    fitted[part] = fitted_vectors(sums[first[part]], times[first[part]], features, often)
                    total += weights_by_class(member[:, part], times[first[part]], fitted[part], features)
                vectors[known] = fitted[same]
            base = np.log10(learnt + 0.5)[word]
            model = base + np.einsum("ij,ij->i", vectors[word], wide[found["before"]]) / np.log(10)
            row, at = np.unique(found["row"], return_inverse=True)
            sums = {name: np.bincount(at, values, len(row)) for name, values in (("known", learnt[word] > 0), ("base", base), ("model", model))}
            yield pd.DataFrame({"row": row, **sums, "at": None}).astype({"known": "int64"})
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"row": None, "known": None, "base": total.ravel()[cells], "model": None, "at": cells})

    grouped = uses.groupBy("word").agg(F.collect_list("data").alias("parts"))
    return materialize(grouped.mapInPandas(finish, "row long, known long, base double, model double, at int"))


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every document; the model learns from those not ``held_out`` (a column).

    One row a document: id, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (those that occur in training texts), ``train_tokens``, ``base_score`` (log10
    probability from smoothed word frequencies alone) and ``score`` (log10 probability
    under the model).  Null texts are empty.  Repeated rows come out repeated.  Further
    columns are not read.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), held_out.alias("held_out"))
    counts = materialize(word_counts(source))
    totals = counts.agg(F.sum("learnt"), F.count_if(F.col("learnt") > 0), F.sum(F.col("learnt") + F.col("held"))).first()
    total, distinct, everything = (int(v or 0) for v in totals)
    frequent = F.col("learnt") + F.col("held") >= everything / DICTIONARY
    known = counts.filter(frequent).toPandas().sort_values(["learnt", "word"], ascending=[False, True])
    dictionary = {bytes(w): c for w, c in zip(known["word"], known["learnt"])}
    top = {w: i for i, w in enumerate([END, *[w for w in dictionary if w != END][: TOP_WORDS - 1]])}

    # Training uses of each class; a class of endings has room for one unseen word.
    ending = F.crc32(F.substring("word", -2, 2)) % ENDINGS
    rare = (
        counts.filter(~F.col("word").isin([bytearray(w) for w in top]))
        .filter("learnt > 0").groupBy(ending.cast("int").alias("ending")).agg(F.sum(F.col("learnt") + 0.5).alias("uses"))
    )
    uses = np.full(CLASSES, 0.5)
    for row in rare.collect():
        uses[TOP_WORDS + row["ending"]] += row["uses"]
    for word, at in top.items():
        uses[at] += dictionary.get(word, 0)
    shares = uses / uses.sum()

    words = Dictionary.of(dictionary, top)
    network, passed = train(source, words, shares)
    features, often = context_features(network, shares)
    rare_parts = rare_words(passed.filter("word is not null").select("word", "data"), features, often)

    # Codes outside the dictionary add nothing here but the normaliser of their class.
    size = len(words.place)
    own_vectors = np.zeros((len(words.classes), DIMENSIONS + 1), np.float32)
    fitted = np.flatnonzero((words.classes[:size] >= TOP_WORDS) & (words.uses > 0))
    sums = feature_sums(passed.filter("place is not null"), features, size)
    for start in range(0, len(fitted), 1024):
        at = fitted[start : start + 1024]
        own_vectors[at] = fitted_vectors(sums[at].astype(np.float32), words.uses[at], features, often)
    names = list(words.place)
    own = pd.DataFrame({"word": [names[i] for i in fitted], "learnt": words.uses[fitted].astype(int), "vector": [own_vectors[i].tobytes() for i in fitted]})
    weights = class_sums(source.sparkSession.createDataFrame(own, "word binary, learnt long, vector binary"), features, often)
    weights += _added_up(rare_parts.filter("at is not null").select("at", F.col("base").alias("value")), weights.shape)
    within_class = np.zeros((CLASSES, CLASSES + 1))
    within_class[TOP_WORDS:] = np.log10(weights)
    logs = np.append(np.log10(words.uses + 0.5), np.zeros(ENDINGS))
    is_known = np.append(words.uses > 0, np.zeros(ENDINGS, bool))
    shared = source.sparkSession.sparkContext.broadcast((network, network.normalisers(), words.classes, own_vectors, within_class))
    code_type = words.code_type()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net, normaliser, classes, own_vectors, within_class = shared.value
        first, second = (net.vectors @ m @ net.outputs.T for m in net.before)
        # What depends on the word and the class before it only.
        near = (second + net.bias) / np.log(10) - within_class.T
        wide = np.column_stack([features, np.ones(len(features), np.float32)])
        for batch in batches:
            for start in range(0, len(batch), 256):
                block = batch.iloc[start : start + 256]
                codes = np.frombuffer(b"".join(block["data"]), code_type)
                sizes = block["data"].str.len().to_numpy() // code_type.itemsize
                begin = np.cumsum(sizes) - sizes
                last2, last1, word = contexts(np.insert(classes[codes], begin, START))
                base = logs[codes]
                model = (first[last2, word] - normaliser[last2, last1]) / np.log(10) + near[last1, word]
                inside = np.flatnonzero((word >= TOP_WORDS) & (codes < size))
                vectors = np.einsum("ij,ij->i", own_vectors[codes[inside]], wide[last1[inside]])
                model[inside] += base[inside] + vectors / np.log(10)
                sums = {"known": is_known[codes].astype(np.int64), "base": base, "model": model}
                yield block[["row", "id", "held_out"]].assign(n=sizes, **{k: np.add.reduceat(v, begin) for k, v in sums.items()})

    id_type = source.schema["id"].dataType.simpleString()
    own_parts = passed.filter("row is not null").select("row", "id", "held_out", "data").mapInPandas(
        score, f"row long, id {id_type}, held_out boolean, n long, known long, base double, model double"
    )
    parts = own_parts.unionByName(rare_parts.filter("row is not null").drop("at"), allowMissingColumns=True)
    per_doc = parts.groupBy("row").agg(
        F.max("id").alias("id"), F.max("held_out").alias("held_out"), *[F.sum(c).alias(c) for c in ("n", "known", "base", "model")]
    )
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    return per_doc.select(
        F.col("id").alias(doc_id),
        "held_out",
        F.col("n").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n") * scale).alias("base_score"),
        F.col("model").alias("score"),
    )
