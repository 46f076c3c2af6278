"""Periodic runs of words, with a dictionary of basic factors.

The dictionary names every factor (stretch of words) whose length is a power of
two, so that equal factors of one text share a name: the name of a factor is the
pair of names of its halves. Factors that occur once can't repeat any more at
greater lengths and leave the dictionary, so ordinary text is done after a few
lengths.

Inside a run of period q, a factor of at least q words occurs again exactly q
words later, and so on: its occurrences are an arithmetic progression with step
q. So successive positions whose next occurrence is q words away are one run,
already extended as far as it goes. A run shows at every length from q on; taking
it at the smallest such length finds it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
# Texts searched together; a longer text is searched alone.
SLICE_BYTES = 4 << 20


def find_runs(words: np.ndarray, texts: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, by start and then period.

    ``words`` are numbers of words and ``texts`` those of the texts that they stand
    in, in ascending order; no run crosses texts. A run is a stretch of at least
    ``min_words`` words and ``MIN_PERIODS`` of its smallest periods that no
    neighbouring word extends.
    """
    at = np.arange(len(words))
    names = texts.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    found = [np.zeros((0, 3), dtype=np.int64)]
    width = 1
    while len(at):
        order = np.argsort(names, kind="stable")
        ordered, places = names[order], at[order]
        same = ordered[1:] == ordered[:-1]
        step = np.zeros(len(at), dtype=np.int64)
        step[order[:-1][same]] = np.diff(places)[same]

        # Stretches of positions with one step; those of a long enough run hold at least ``least`` positions.
        near = np.flatnonzero((step > width // 2) & (step <= width))
        if len(near):
            new = np.ones(len(near), dtype=bool)
            new[1:] = (np.diff(at[near]) != 1) | (np.diff(step[near]) != 0)
            first = np.flatnonzero(new)
            held = np.diff(np.append(first, len(near)))
            start, period = at[near[first]], step[near[first]]
            length = held - 1 + width + period
            long = length >= np.maximum(min_words, MIN_PERIODS * period)
            found.append(np.stack([start, length, period], axis=1)[long])

        # A factor of twice the width can repeat only if both of its halves do.
        again = step > 0
        again[order[1:][same]] = True
        name = np.empty(len(at), dtype=np.int64)
        name[order] = np.cumsum(np.append(0, ~same))
        at, name = at[again], name[again]
        second = np.full(len(words) + width, -1)
        second[at] = name
        second = second[at + width]
        whole = second >= 0
        at, names = at[whole], name[whole] * len(words) + second[whole]
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: list[list[int]]) -> bytes:
    """``words`` joined by spaces, each run of ``runs`` cut down to its first period."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) per row of ``docs``.

    ``runs`` holds start, length and period of every run of the text, numbered in
    words from 0; ``collapsed`` is the text without the repeats: a word goes if a
    run covers it after its first period. A null text counts as empty. Each row is
    judged by itself, so repeated rows give repeated results.
    """

    def search(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        split = [text.split() for text in texts]
        sizes = [len(words) for words in split]
        numbers = pa.array([w for words in split for w in words], pa.large_binary()).dictionary_encode().indices
        text = np.repeat(np.arange(len(split)), sizes)
        runs = find_runs(numbers.to_numpy().astype(np.int64), text, min_words)
        first = np.cumsum([0, *sizes])
        owner = text[runs[:, 0]]
        runs[:, 0] -= first[owner]
        bounds = np.searchsorted(owner, np.arange(len(split) + 1))
        own = [runs[i:j].tolist() for i, j in zip(bounds, bounds[1:])]
        collapsed = pa.array([without_repeats(w, r) for w, r in zip(split, own)], pa.large_binary())
        spans = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
             collapsed.cast(pa.large_string(), safe=False).cast(pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size, begin = batch.column("doc_id"), [], 0, 0
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                data = text.as_py() or b""
                if texts and size + len(data) > SLICE_BYTES:
                    yield search(ids.slice(begin, len(texts)), texts)
                    texts, size, begin = [], 0, row
                texts.append(data)
                size += len(data)
            if texts:
                yield search(ids.slice(begin, len(texts)), texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {id_type}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
        "collapsed string",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its number of runs, its most repeated run and hashes of the results.

    The most repeated run has the greatest length in periods; of equal ones the
    first counts, then the one with the shorter period. Without runs its columns
    are null.
    """
    # Fractions of whole numbers below 2**26 are equal as doubles only if they are equal.
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), -r["start"], -r["period"], r.alias("run"))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("top", F.array_max(ranked)["run"])
    return found.select(
        "doc_id",
        F.array_size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
