"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are), then normalised. Bisection finds the
exponent that meets a target entropy or a limit on repetition. The budget is
the smallest that uses every document, so small sources repeat and nothing is
left out, unless the caller gives a budget.

The weights are realised as a sequence of blocks of equal budget, each with
every source in its weight. Within a source, documents are permuted by hash. A
document's place comes from a table of token sums over hash ranges, so no
document is shuffled and a source may hold any share of the rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navette.llm.common import WORD_CLASS, set_aside

HASH_RANGES = 256
# Sources whose table of places is known to be small enough to send to every task (2 KB each).
BROADCAST_SOURCES = 4000


@dataclass(frozen=True)
class Mixture:
    """Exponent, and per source its weight and how often each document is used."""

    exponent: float
    budget: float
    weights: dict[str | None, float]
    repeats: dict[str | None, float]


def temperature_weights(tokens: dict, exponent: float) -> dict:
    """Normalised token shares raised to ``exponent``."""
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent for s, n in tokens.items()}
    norm = sum(raised.values())
    return {s: x / norm for s, x in raised.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def solve_mixture(
    tokens: dict,
    max_repeats: float | None = 1.5,
    target_entropy: float | None = None,
    budget: float | None = None,
) -> Mixture:
    """The flattest mixture within ``max_repeats``, or the one of ``target_entropy``.

    ``tokens`` maps each source to its positive token count. Entropy falls and
    the largest repetition falls as the exponent rises, so either is bisected.
    A target outside what exponents from 0 to 1 can reach gives the nearest end.
    """
    if not tokens:
        return Mixture(1.0, 0.0, {}, {})

    def mixture(exponent: float) -> Mixture:
        weights = temperature_weights(tokens, exponent)
        total = budget or max(n / weights[s] for s, n in tokens.items())
        return Mixture(exponent, total, weights, {s: total * weights[s] / n for s, n in tokens.items()})

    def too_flat(m: Mixture) -> bool:
        if target_entropy is not None:
            return entropy(m.weights) > target_entropy
        return max_repeats is not None and max(m.repeats.values()) > max_repeats

    if not too_flat(mixture(0.0)):
        return mixture(0.0)
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(mixture(middle)) else (low, middle)
    return mixture(high)


ADDED = ("mix_copy", "mix_tokens", "mix_weight", "mix_block", "mix_order")


def token_count(text: str = "text") -> Column:
    """White-space words of a text and one end mark; 1 for a null or empty text."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD_CLASS)) + F.lit(1).cast("long")


def mix(
    docs: DataFrame,
    max_repeats: float | None = 1.5,
    target_entropy: float | None = None,
    budget: float | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 7,
) -> DataFrame:
    """One row per use of a document, with its place in the mixed sequence.

    Keeps the columns of ``docs``, except those with the name of a new one, and adds ``mix_copy`` (0 for the first use),
    ``mix_tokens``, ``mix_weight`` (of the source), ``mix_block`` and
    ``mix_order`` (sorts a block). A null source is a source of its own. Equal
    rows are separate documents. An empty table gives an empty result.
    """
    # Uniform in [0, 1): the document's place in its source's permutation, before correction.
    spread = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40)))
    rows, columns = set_aside(docs, ("doc_id", "text", "source"))
    placed = rows.withColumns({"mix_tokens": token_count(), "_spread": spread})
    cell = F.floor(F.col("_spread") * HASH_RANGES).cast("int")
    sums = placed.groupBy("source", cell.alias("cell")).agg(F.sum("mix_tokens").alias("n"))
    found: dict[str | None, list[int]] = {}
    for source, i, n in sums.collect():
        found.setdefault(source, [0] * HASH_RANGES)[i] = n
    plan = solve_mixture({s: sum(n) for s, n in found.items()}, max_repeats, target_entropy, budget)
    blocks = max(1, math.ceil(plan.budget / block_tokens))

    table = []
    for source, counts in found.items():
        total, before, starts = sum(counts), 0, []
        for n in [*counts, 0]:
            starts.append(before / total)
            before += n
        table.append((source, plan.weights[source], plan.repeats[source], starts))
    sources = docs.sparkSession.createDataFrame(
        table, "_source string, mix_weight double, _repeats double, _starts array<double>"
    )
    if len(table) <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    joined = placed.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    inside = F.col("_spread") * HASH_RANGES - cell
    start, end = F.get("_starts", cell), F.get("_starts", cell + 1)
    copies = F.sequence(F.lit(0), F.ceil("_repeats").cast("int") - 1)
    # Use c of a document at place p lies at c + p of the source's repeats.
    return (
        joined.withColumn("_place", start + inside * (end - start))
        .withColumn("mix_copy", F.explode(F.filter(copies, lambda c: c + F.col("_place") < F.col("_repeats"))))
        .withColumn(
            "mix_block",
            F.least(
                F.lit(blocks - 1),
                F.floor((F.col("mix_copy") + F.col("_place")) / F.col("_repeats") * blocks).cast("int"),
            ),
        )
        .withColumn("mix_order", F.xxhash64(F.lit(seed + 1), "doc_id", "mix_copy", "mix_block"))
        .select(*(c for c, name in zip(columns, docs.columns) if name not in ADDED), *ADDED)
    )
