"""Quality classifier by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. Text compresses better with the dictionary of its own kind, so the
difference of the two compressed sizes, over the length, tells them apart. It
is turned into a probability by a logistic fit on labelled texts kept aside.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from navette.llm.common import labelled_sample

LEVEL = 3
# A text is compressed block by block, so that each block depends on the dictionary.
BLOCK = 4096
DICTIONARY_BYTES = 110 * 1024


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; with too little text to train on, the text itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or b"\n" * 8


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


@dataclass
class CompressionClassifier:
    """Dictionaries of good and bad text, and the logistic fit of the difference."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    shift: float = 0.0
    ready: tuple | None = field(default=None, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"ready": None}

    def difference(self, text: str | None) -> float:
        """Size with the bad dictionary less that with the good one, per byte; 0 for no text."""
        if self.ready is None:
            self.ready = compressor(self.good), compressor(self.bad)
        good, bad = self.ready
        data = (text or "").encode("utf-8", "surrogatepass")
        total = 0
        for i in range(0, len(data), BLOCK):
            block = data[i:i + BLOCK]
            total += len(bad.compress(block)) - len(good.compress(block))
        return total / max(len(data), 1)

    def score(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.shift, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 60) -> tuple[float, float]:
    """Slope and shift of a one-variable logistic regression, by Newton's method with a weak prior."""
    scale = float(x.std()) or 1.0
    design = np.stack([x / scale, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    prior = np.diag([1e-2, 1e-4])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        grad = design.T @ (p - y) + prior @ weights
        hessian = (design * (p * (1 - p) + 1e-9)[:, None]).T @ design + prior
        weights -= np.clip(np.linalg.solve(hessian, grad), -2, 2)
    return float(weights[0] / scale), float(weights[1])


def learn(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 1500) -> CompressionClassifier:
    """Fit on at most ``per_class`` whole texts of each label.

    Two thirds of them build the dictionaries, the rest fits the score.
    ``usable`` says which label rows may be learned from.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", usable, per_class)
    rows = sample.select("doc_id", "text", "label").limit(2 * per_class).collect()
    rows = sorted(((r.doc_id, r.text, r.label) for r in rows if r.text), key=lambda r: (r[0], r[1]))
    build = [r for i, r in enumerate(rows) if i % 3]
    aside = rows[::3]
    blocks = {
        label: [t[i:i + BLOCK].encode("utf-8", "surrogatepass") for _, t, x in build if x == label
                for i in range(0, len(t), BLOCK)]
        for label in (0, 1)
    }
    model = CompressionClassifier(build_dictionary(blocks[1]), build_dictionary(blocks[0]))
    if aside:
        x = np.array([model.difference(t) for _, t, _ in aside])
        model.slope, model.shift = fit_logistic(x, np.array([label for *_, label in aside], dtype=float))
        # The sample holds as much bad as good text; the labels say how common each is.
        found = {r["quality"]: r["count"] for r in labels.where(usable).groupBy("quality").count().collect()}
        taken = [sum(r[2] == label for r in rows) for label in (0, 1)]
        if all(taken):
            model.shift += math.log(found[1] / found[0] * taken[0] / taken[1])
    return model


def score(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """(doc_id, score) per row: how likely the text is good; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.difference(t.as_py()) for t in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(found))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
