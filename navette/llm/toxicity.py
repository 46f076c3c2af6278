"""Toxicity by bags of subword vectors.

A word is the average of the vectors of its character n-grams, so a new
misspelling shares most of them with the word it hides. The vectors of a few
neighbouring words are averaged and go through a linear softmax. Vectors and
softmax are trained together in numpy.

Labels are per text while abuse is a few words in it. Training therefore runs
in passes: each pass takes, of every toxic text, the passages that the model so
far finds worst, and of every clean text, those it is most wrong about. A
text's score comes from its worst passage.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from navette.llm.common import labelled_sample, written
from navette.llm.quality_classifier import fit_logistic

BUCKETS = 1 << 16
SIZE = 12
NGRAMS = (3, 6)  # shortest and longest
PASSAGE = 3
# A long text is learned from stretches of so many words: its worst ones, and others.
STRETCH = 100
WORST, OTHERS = 8, 4
WORD = re.compile(r"[^\W_]+")
CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 512
# Subwords take many times the memory of their words, so a vocabulary goes through in parts.
WORDS_AT_ONCE = 8192


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words' character n-grams, borders marked, word by word; and how many each has."""
    marked = "".join(f"<{w}>" for w in words)
    codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words], dtype=np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    grams, owners, rolling = [], [], np.zeros(len(codes), dtype=np.uint64)
    for n in range(1, NGRAMS[-1] + 1):
        rolling = rolling[: len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(n)
        if n >= NGRAMS[0]:
            inside = room[: len(rolling)] >= n
            grams.append((rolling[inside] >> np.uint64(40)) % np.uint64(BUCKETS))
            owners.append(owner[: len(rolling)][inside])
    owners_of = np.concatenate(owners)
    order = np.argsort(owners_of, kind="stable")
    return np.concatenate(grams)[order].astype(np.int64), np.bincount(owners_of, minlength=len(words))


def in_parts(words: list[str]) -> Iterator[list[str]]:
    return (words[at:at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE))


def mean_of_subwords(values: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The average of each word's subwords, which have one number or one vector each in ``values``."""
    total = np.add.reduceat(values[grams], np.cumsum(sizes) - sizes)
    return total / sizes.reshape(-1, *[1] * (values.ndim - 1))


@dataclass
class SubwordClassifier:
    """``weights`` is the softmax's difference of the two classes for each subword vector."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    known: dict[str, float] = field(default_factory=dict, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def words(self, words: list[str]) -> np.ndarray:
        """Value of each word: the average over its subwords."""
        return np.concatenate([mean_of_subwords(self.weights, *subwords(part)) for part in in_parts(words)])

    def learn_tokens(self, tokens: list[str]) -> None:
        """Remember the values of new tokens; a token is worth its worst word, one without words nothing."""
        parts = [WORD.findall(t) for t in tokens]
        flat = [w for words in parts for w in words]
        values = iter(self.words(flat).tolist() if flat else ())
        for token, words in zip(tokens, parts):
            self.known[token] = max((next(values) for _ in words), default=0.0)

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """Logit of each text's worst passage; a text without words has that of an empty passage."""
        split = [(t or "").lower().split() for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = {w for words in split for w in words}.difference(self.known)
        if new:
            self.learn_tokens(sorted(new))
        found = np.zeros(len(texts))
        for i, words in enumerate(split):
            if words:
                values = np.fromiter(map(self.known.__getitem__, words), dtype=float, count=len(words))
                width = min(PASSAGE, len(values))
                last = len(values) - width + 1
                found[i] = sum(values[k:k + last] for k in range(width)).max() / width
        return found + self.bias

    def score(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.shift, -30, 30)))


def train(texts: list[str], labels: np.ndarray, passes: int = 5, rate: float = 0.5) -> SubwordClassifier:
    """Train vectors and softmax on passages of labelled texts, then calibrate on a fifth kept aside."""
    rng = np.random.default_rng(3)
    index: dict[str, int] = {}
    docs = [np.array([index.setdefault(w, len(index)) for w in WORD.findall(t.lower())], dtype=np.int64) for t in texts]
    parts_of = [subwords(part) for part in in_parts(list(index) or ["-"])]
    sizes = np.concatenate([n for _, n in parts_of])
    grams = [own for flat, n in parts_of for own in np.split(flat, np.cumsum(n)[:-1])]
    vectors, softmax, bias = rng.normal(0, 0.1, (BUCKETS, SIZE)), np.zeros((SIZE, 2)), np.zeros(2)
    aside = np.arange(len(texts)) % 5 == 4

    # The first pass starts from which words the two kinds of text hold.
    hold = np.zeros((2, len(grams)))
    for words, label, out in zip(docs, labels, aside):
        if not out:
            hold[int(label), np.unique(words)] += 1
    many = np.array([max(1, np.sum(labels[~aside] == k)) for k in (0, 1)])
    rates = (hold + 0.5) / (many[:, None] + 1)
    value = np.log(rates[1] / rates[0]) * (hold.sum(axis=0) > 2)
    for turn in range(passes):
        if turn:
            word_vectors = np.concatenate([mean_of_subwords(vectors, *part) for part in parts_of])
            value = word_vectors @ (softmax[:, 1] - softmax[:, 0])
        passages, truth = [], []
        for words, label, out in zip(docs, labels, aside):
            if out or not len(words):
                continue
            width = min(PASSAGE, len(words))
            sums = np.convolve(value[words], np.ones(width), "valid")
            best = np.argsort(-sums)[:3].tolist() if label else [int(sums.argmax()), *rng.integers(0, len(sums), 3)]
            for at in best:
                passages.append(words[at:at + width])
                truth.append(int(label))
        if not passages:
            return SubwordClassifier(np.zeros(BUCKETS), -10.0)
        truth_of = np.array(truth)
        for _ in range(4):
            for at in np.array_split(rng.permutation(len(passages)), max(1, len(passages) // 64)):
                parts = [np.concatenate([grams[w] for w in passages[i]]) for i in at]
                share = [np.concatenate([np.full(sizes[w], 1 / (sizes[w] * len(passages[i]))) for w in passages[i]]) for i in at]
                row = np.repeat(np.arange(len(at)), [len(p) for p in parts])
                gram, share_of = np.concatenate(parts), np.concatenate(share)[:, None]
                bag = np.zeros((len(at), SIZE))
                np.add.at(bag, row, vectors[gram] * share_of)
                logits = bag @ softmax + bias
                p = np.exp(logits - logits.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                p[np.arange(len(at)), truth_of[at]] -= 1
                back = p @ softmax.T
                softmax -= rate * bag.T @ p / len(at) * 4
                bias -= rate * p.mean(axis=0)
                np.add.at(vectors, gram, -rate * share_of * back[row])
    model = SubwordClassifier(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))
    if aside.any():
        logits = model.worst([texts[i] for i in np.flatnonzero(aside)])
        model.slope, model.shift = fit_logistic(logits, labels[aside])
    return model


def word_values(sample: DataFrame) -> np.ndarray:
    """For each bucket of words, how much more often toxic than clean texts of ``sample`` hold one (log ratio)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                held = np.unique(word_buckets(WORD.findall((text.as_py() or "").lower())))
                yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(np.full(len(held), label))], ["bucket", "label"])

    rows = sample.select("text", "label").mapInArrow(run, "bucket bigint, label bigint").groupBy("bucket", "label").count()
    hold = np.zeros((2, BUCKETS))
    for bucket, label, n in rows.collect():
        hold[label, bucket] = n
    texts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    rates = (hold + 0.5) / np.array([[texts.get(label, 0) + 1] for label in (0, 1)])
    return np.log(rates[1] / rates[0]) * (hold.sum(axis=0) > 2)


def word_buckets(words: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) % BUCKETS for w in words], dtype=np.int64)


def telling_stretches(text: str, values: np.ndarray) -> str:
    """The stretches of a long text that hold its worst passages by ``values``, and others from all over it."""
    words = WORD.findall(text.lower())
    if len(words) <= (WORST + OTHERS) * STRETCH:
        return text
    sums = np.convolve(values[word_buckets(words)], np.ones(PASSAGE), "valid")
    worst = np.maximum.reduceat(sums, np.arange(0, len(sums), STRETCH))
    order = np.argsort(-worst, kind="stable")
    rest = np.sort(order[WORST:])
    chosen = np.sort(np.append(order[:WORST], rest[np.linspace(0, len(rest) - 1, OTHERS).astype(int)]))
    return "\n".join(" ".join(words[i * STRETCH:(i + 1) * STRETCH + PASSAGE - 1]) for i in chosen)


def learn(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 1500) -> SubwordClassifier:
    """Train on at most ``per_class`` texts of each label.

    ``usable`` says which label rows may be learned from. Without any labelled
    text every text counts as clean. Texts are searched whole where they lie; of a
    very long one only the stretches that tell most are brought to the driver.
    """
    sample = written(labelled_sample(docs.select("doc_id", "text"), labels, "toxic", usable, per_class), "labelled")
    values = word_values(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [telling_stretches(t.as_py() or "", values) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("label")], batch.schema.names)

    rows = sample.select("doc_id", "text", "label").mapInArrow(run, sample.select("doc_id", "text", "label").schema)
    rows = sorted((r.doc_id, r.text, r.label) for r in rows.limit(2 * per_class).collect() if r.text)
    return train([t for _, t, _ in rows], np.array([label for *_, label in rows], dtype=float))


def score(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """(doc_id, score) per row: how likely the text is toxic; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = model.score(model.worst(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
