"""Quality rules: a learned, readable decision list over text statistics.

Statistics of each text are plain DataFrame expressions. Sequential covering
learns rules from labelled statistics: it grows a conjunction of threshold
conditions that covers many rejected and few accepted texts, prunes it on rows
kept aside, removes the rows it covers and starts again. The list becomes one
ordered conditional expression, so applying it needs neither Python nor a
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navette.llm.common import SPACE_CLASS, WORD_CLASS, labelled_sample

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_bangs"
)

# What rules may test, as SQL over the statistics; every value is finite for any text.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals_per_word": "n_capitals / greatest(n_words, 1)",
    "bangs_per_word": "n_bangs / greatest(n_words, 1)",
}


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more.

    Windows are compared by hash; only texts with a repeated hash sort theirs.
    """

    def covered(starts: Column) -> Column:
        # Each window covers its words up to the start of the next one.
        steps = F.transform(
            starts, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW_WORDS)))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeated_starts(ordered: Column) -> Column:
        # Equal windows are neighbours once sorted by hash.
        marked = F.transform(
            ordered,
            lambda x, i: F.when(
                (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]), x["i"]
            ),
        )
        return F.sort_array(F.array_compact(marked))

    def count(windows: Column) -> Column:
        pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        repeats = bound(F.sort_array(pairs), lambda ordered: bound(repeated_starts(ordered), covered))
        return F.when(F.array_size(F.array_distinct(windows)) < F.array_size(windows), repeats)

    starts = F.sequence(F.lit(1), F.array_size(words) - (WINDOW_WORDS - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    return F.coalesce(F.when(F.array_size(words) >= WINDOW_WORDS, bound(windows, count)), F.lit(0).cast("long"))


def statistics(text: Column) -> Column:
    """All statistics of one text as a struct."""

    def size(array: Column) -> Column:
        return F.array_size(array).cast("long")

    lines = F.transform(
        F.filter(F.split(text, "\n"), lambda s: s.rlike(WORD_CLASS)), lambda s: F.xxhash64(s)
    )
    words = F.array_remove(F.split(text, SPACE_CLASS + "+"), "")
    of_words = bound(
        words,
        lambda w: F.struct(
            size(w).alias("n"),
            F.length(F.array_join(w, "")).cast("long").alias("chars"),
            repeated_words(w).alias("repeated"),
        ),
    )
    of_lines = bound(lines, lambda x: F.struct(size(x).alias("n"), (size(x) - size(F.array_distinct(x))).alias("again")))
    return bound(
        F.struct(of_words.alias("w"), of_lines.alias("l")),
        lambda s: F.struct(
            s["w"]["n"].alias("n_words"),
            s["w"]["chars"].alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            s["l"]["again"].alias("n_dup_lines"),
            s["w"]["repeated"].alias("n_repeat_words"),
            s["l"]["n"].alias("n_lines"),
            F.regexp_count(text, F.lit("[A-Z]{2,}")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit("[!?]{2,}")).cast("long").alias("n_bangs"),
        ),
    )


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the statistics of each text; a null text counts as empty.

    Columns of ``docs`` that have the name of a statistic are replaced. The
    statistics come out of an ``explode`` of one element, past which Spark
    pushes no filter: a filter on them would otherwise compute them again.
    """
    rest = [c for c in docs.columns if c not in STATISTICS]
    body = F.coalesce(F.col(text), F.lit(""))
    found = F.explode(F.transform(F.array(body), statistics)).alias("_found")
    return docs.select(*rest, found).select(*rest, *(F.col("_found")[c].alias(c) for c in STATISTICS))


def base_failed() -> Column:
    """The fixed rule: too few words, or too large a share of repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold`` when ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>=' if self.above else '<'} {self.threshold!r}D"

    def holds(self, value: float) -> bool:
        return (value >= self.threshold) == self.above


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that reject a text; a text that meets none is kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def kept(self) -> Column:
        """False where some rule holds, as one conditional expression."""
        if not self.rules:
            return F.lit(True)
        cases = " ".join(
            f"WHEN {' AND '.join(c.sql() for c in rule)} THEN false" for rule in self.rules
        )
        return F.expr(f"CASE {cases} ELSE true END")


def thresholds(values: list[float], parts: int = 24) -> list[float]:
    """Distinct cut points at even ranks, with the distinct values nearest either end."""
    ordered = sorted(values)
    distinct = sorted(set(values))
    even = {ordered[i * (len(ordered) - 1) // parts] for i in range(1, parts + 1)}
    return sorted(even | set(distinct[1:4]) | set(distinct[-3:]))


def cover(
    rows: list[tuple[dict[str, float], int]],
    min_precision: float = 0.95,
    min_covered: int = 5,
    max_rules: int = 12,
    max_conditions: int = 3,
) -> DecisionList:
    """Learn a decision list from (statistics, label) rows; label 0 means reject.

    Every third row is kept aside for pruning. A rule joins the list only if at
    least ``min_precision`` of what it covers is labelled 0, on the growing and
    on the pruning rows. With no rows of either class the list is empty.
    """
    bad = sum(1 << i for i, (_, label) in enumerate(rows) if label == 0)
    everything = (1 << len(rows)) - 1
    if not bad or bad == everything:
        return DecisionList(())
    aside = sum(1 << i for i in range(0, len(rows), 3))
    # One bit per row: counting what a conjunction covers is an AND and a bit count.
    masks: dict[Condition, int] = {}
    for name in FEATURES:
        values = [stats[name] for stats, _ in rows]
        for cut in thresholds(values):
            above = sum(1 << i for i, v in enumerate(values) if v >= cut)
            masks[Condition(name, True, cut)] = above
            masks[Condition(name, False, cut)] = everything & ~above

    def purity(covered: int) -> float:
        n = covered.bit_count()
        return (covered & bad).bit_count() / n if n else 0.0

    rules: list[tuple[Condition, ...]] = []
    left = everything
    while len(rules) < max_rules:
        grow, prune = left & ~aside, left & aside
        rule: list[Condition] = []
        covered = grow
        while len(rule) < max_conditions and purity(covered) < 1:
            def worth(c: Condition) -> tuple[float, int]:
                kept = covered & masks[c]
                hits = (kept & bad).bit_count()
                # Precision with a prior of one accepted row, so that tiny rules don't win.
                return hits / (kept.bit_count() + 1), hits

            best = max(masks, key=worth)
            if covered & masks[best] == covered:
                break
            covered &= masks[best]
            rule.append(best)

        def spans(conditions: list[Condition], over: int) -> int:
            for c in conditions:
                over &= masks[c]
            return over

        while len(rule) > 1:
            shorter = [rule[:i] + rule[i + 1:] for i in range(len(rule))]
            best_short = max(shorter, key=lambda r: purity(spans(r, prune)))
            if purity(spans(best_short, prune)) < max(purity(spans(rule, prune)), min_precision):
                break
            rule = best_short
        hit = spans(rule, left)
        sure = min(purity(spans(rule, grow)), purity(spans(rule, prune)) if spans(rule, prune) else 1.0)
        if not rule or sure < min_precision or (hit & bad).bit_count() < min_covered:
            break
        rules.append(tuple(rule))
        left &= ~hit
    return DecisionList(tuple(rules))


def learn_rules(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> DecisionList:
    """Learn from the statistics of at most ``per_class`` labelled texts of each class."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", F.lit(True), per_class)
    stats = with_statistics(sample).where(~base_failed())
    rows = stats.select("label", *(F.expr(sql).alias(name) for name, sql in FEATURES.items())).collect()
    ordered = sorted(rows, key=tuple)
    return cover([({name: row[name] for name in FEATURES}, row["label"]) for row in ordered])


def judge(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """``docs`` with the statistics, ``base_failed`` and ``kept``."""
    return (
        with_statistics(docs)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & rules.kept())
    )
