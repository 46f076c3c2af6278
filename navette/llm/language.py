"""Language identification in two steps: the family first, then the language within it.

A text is a histogram of hashed byte trigrams. Linear support vector machines,
one for each pair of families, vote on the family; those of each pair of its
languages vote on the language. Close languages are thus told apart by machines
that saw nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 2048
LETTER = regex.compile(r"\p{L}")
# Families of common languages, by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "celtic": "ga cy gd br",
    "indic": "hi bn mr gu pa ne ur si",
    "turkic": "tr az kk uz ky tk",
    "semitic": "ar he am mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def histogram(text: str | None) -> np.ndarray:
    """Square roots of the shares of a text's hashed trigrams, scaled to length one; zeros for no trigram."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(BUCKETS, dtype=np.float32)
    mixed = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    buckets = (mixed * np.uint32(2654435761)) >> np.uint32(21)
    return np.sqrt(np.bincount(buckets, minlength=BUCKETS) / len(buckets)).astype(np.float32)


def train_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, rounds: int = 150) -> np.ndarray:
    """Weights and bias of a linear machine for labels -1 and 1: squared hinge loss, accelerated descent.

    Both classes weigh the same, however many texts they have.
    """
    x = np.concatenate([x, np.ones((len(x), 1), dtype=x.dtype)], axis=1)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1], dtype=x.dtype)
    for i in range(rounds):
        short = np.maximum(0, 1 - y * (x @ ahead))
        moved = ahead - 0.24 * (penalty * ahead - 2 * x.T @ (share * y * short))
        ahead = moved + i / (i + 3) * (moved - weights)
        weights = moved
    return weights


@dataclass
class Choice:
    """One-versus-one machines over some options."""

    options: list[str]
    machines: np.ndarray  # a row for each pair of options

    @classmethod
    def learn(cls, x: np.ndarray, names: np.ndarray) -> Choice:
        options = sorted(set(names.tolist()))
        machines = [
            train_machine(x[(names == a) | (names == b)], np.where(names[(names == a) | (names == b)] == a, 1.0, -1.0).astype(x.dtype))
            for a, b in combinations(options, 2)
        ]
        return cls(options, np.array(machines, dtype=np.float32).reshape(-1, x.shape[1] + 1))

    def pick(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the option with most votes, and how sure: the product of its machines' logistic margins."""
        n = len(self.options)
        votes, sure = np.zeros((len(x), n)), np.zeros((len(x), n))
        if len(self.machines):
            margins = x @ self.machines[:, :-1].T + self.machines[:, -1]
            for k, (a, b) in enumerate(combinations(range(n), 2)):
                votes[:, a] += margins[:, k] > 0
                votes[:, b] += margins[:, k] <= 0
                sure[:, a] -= np.logaddexp(0, -4 * margins[:, k])
                sure[:, b] -= np.logaddexp(0, 4 * margins[:, k])
        # Equal votes go to the surer option.
        best = (votes + np.exp(sure) / 2).argmax(axis=1)
        return best, np.exp(sure[np.arange(len(x)), best])


@dataclass
class LanguageClassifier:
    families: Choice
    languages: dict[str, Choice]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and certainty of each text; ``und`` and 0 for one without a letter."""
        names, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows = [i for i, t in enumerate(texts) if t and LETTER.search(t)]
        if not rows or not self.families.options:
            return names, sure
        x = np.stack([histogram(texts[i]) for i in rows])
        family, certain = self.families.pick(x)
        for k, name in enumerate(self.families.options):
            own = np.flatnonzero(family == k)
            if len(own):
                choice = self.languages[name]
                language, within = choice.pick(x[own])
                for i, at, p in zip(own, language, within):
                    names[rows[i]], sure[rows[i]] = choice.options[at], certain[i] * p
        return names, sure


def learn(docs: DataFrame, usable: Column, per_language: int = 800) -> LanguageClassifier:
    """Train on about ``per_language`` whole texts of each language.

    ``usable`` says which rows may be learned from; rows without an id, a
    language or a text are left out.
    """
    known = docs.where(usable & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {lang: n for lang, n in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageClassifier(Choice([], np.zeros((0, BUCKETS + 1))), {})
    parts = 1 << 20
    rate = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, int(parts * min(1, per_language / n)))))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < rate[F.col("lang")])
    rows = picked.select("doc_id", "lang", "text").limit(2 * per_language * len(counts))
    rows = sorted((r.doc_id, r.lang, r.text) for r in rows.collect() if LETTER.search(r.text))
    x = np.stack([histogram(t) for *_, t in rows]) if rows else np.zeros((0, BUCKETS), dtype=np.float32)
    langs = np.array([lang for _, lang, _ in rows], dtype=object)
    families = np.array([FAMILY_OF.get(lang, lang) for lang in langs], dtype=object)
    return LanguageClassifier(
        Choice.learn(x, families),
        {f: Choice.learn(x[families == f], langs[families == f]) for f in set(families.tolist())},
    )


def identify(docs: DataFrame, model: LanguageClassifier, at_once: int = 512) -> DataFrame:
    """(doc_id, lang_pred, score) per row, from the whole text alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                names, sure = model.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(sure)], ["doc_id", "lang_pred", "score"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")
