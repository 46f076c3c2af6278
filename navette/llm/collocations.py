"""Phrases whose words belong together, counted in suffix subtrees.

A phrase of up to ``DEPTH`` words is a path from the root of a suffix tree that
is cut off at that depth, and its number of occurrences is the sum over the
leaves below it. The tree is never built whole. Its suffixes are partitioned by
prefix: first every word is counted, then words are put into groups whose
suffixes fit in memory, and each group's subtrees are built by one task. A word
with too many suffixes of its own is parted by the word that follows it, and a
pair of words by the third.

Suffixes leave a block of texts sorted, with equal ones counted together, so what
travels grows with the different phrases of a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navette.llm.common import written
from navette.llm.suffix_dedup import pack_columns, unpack_columns

DEPTH = 3
# Texts encoded together, and those whose suffixes leave a task in one piece.
SLICE_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20
# Suffixes in the subtrees that one task builds; a prefix with an eighth of them is parted.
GROUP_SUFFIXES = 1_000_000
CELLS_PER_GROUP = 64
# Pairs below this share of a block's words are not counted before the tree is.
PAIR_SHARE = 1 / 8192
NO_LANGUAGE = "und"

# Everything that ends a piece of text becomes a byte that UTF-8 never has.
STOP = b"\xff"
NORMAL = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + STOP * 10
)


class Block:
    """Texts as numbers: ``names`` holds their languages and words, ``suffixes`` a row per word position.

    A row has the numbers of the language and of the next ``DEPTH`` words; after the
    end of a piece they are those of ``STOP``.
    """

    def __init__(self, slices: list[pa.Array], languages: list[pa.Array], sizes: list[int]):
        coded = pa.chunked_array([*slices, *languages]).unify_dictionaries()
        names = coded.chunk(0).dictionary.to_pylist()
        numbers = np.concatenate([c.indices.to_numpy() for c in coded.chunks])  # 32 bits each
        words, language = numbers[:sum(sizes)], numbers[sum(sizes):]
        stop = names.index(STOP)
        columns = [np.repeat(language, sizes), words]
        for ahead in range(1, DEPTH):
            following = np.append(words[ahead:], np.full(ahead, stop, dtype=np.int32))
            columns.append(np.where(columns[-1] == stop, np.int32(stop), following))
        self.names = names
        present = words != stop
        self.suffixes = np.stack([column[present] for column in columns])


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The texts (``lang``, ``text``) of a task in blocks of about ``BLOCK_BYTES``."""
    slices, languages, sizes, tokens, owners, held, total = [], [], [], [], [], 0, 0

    def encode(values: list[bytes]) -> pa.Array:
        return pa.array(values, pa.large_binary()).dictionary_encode()

    for batch in batches:
        for language, text in zip(batch.column("lang").cast(pa.binary()), batch.column("text").cast(pa.binary())):
            data = text.as_py()
            if not data:
                continue
            words = data.translate(NORMAL).replace(STOP, b" \xff ").split()
            words.append(STOP)
            tokens += words
            sizes.append(len(words))
            owners.append(language.as_py())
            held += len(data)
            total += len(data)
            if held > SLICE_BYTES:
                slices.append(encode(tokens))
                languages.append(encode(owners))
                tokens, owners, held = [], [], 0
            if total > BLOCK_BYTES:
                yield Block([*slices, encode(tokens)], [*languages, encode(owners)], sizes)
                slices, languages, sizes, tokens, owners, held, total = [], [], [], [], [], 0, 0
    if sizes:
        yield Block([*slices, encode(tokens)], [*languages, encode(owners)], sizes)


def merged(columns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of ``columns`` in ascending order, with the sums of their ``counts``."""
    if not columns.shape[1]:
        return columns, counts
    # Each further row ranks the columns among those that were equal so far.
    rank = columns[0].astype(np.int64)
    for row in columns[1:]:
        rank = np.unique(rank * (int(row.max()) + 1) + row, return_inverse=True)[1]
    order = np.argsort(rank, kind="stable")
    first = np.flatnonzero(np.diff(rank[order], prepend=-1))
    return columns[:, order[first]], np.add.reduceat(counts[order], first)


def prefix_code(columns: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A hash for the names in each of ``columns``, the same in every block."""
    code = np.zeros(columns.shape[1], dtype=np.uint64)
    for row in columns:
        code = (code ^ hashes[row]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(32)
    return code


def name_hashes(names: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(name) for name in names], dtype=np.uint64)


def as_text(values: list[bytes | None]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string(), safe=False)


def count_prefixes(docs: DataFrame) -> DataFrame:
    """(lang, word, following, code, n): how often words occur, and frequent pairs.

    ``following`` is null for single words. Pairs that are rare in their block are
    left out, so their sums may be a little low.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            pairs, n = merged(block.suffixes[:3], np.ones(block.suffixes.shape[1], dtype=np.int64))
            words, total = merged(pairs[:2], n)
            often = (n > PAIR_SHARE * n.sum()) & (pairs[2] != block.names.index(STOP))
            code = prefix_code(words, name_hashes(block.names)) >> np.uint64(1)
            name = block.names.__getitem__
            yield pa.RecordBatch.from_arrays(
                [
                    *(as_text([*map(name, words[i]), *map(name, pairs[i, often])]) for i in (0, 1)),
                    as_text([*[None] * len(total), *map(name, pairs[2, often])]),
                    pa.array(np.append(code.astype(np.int64), np.zeros(often.sum(), dtype=np.int64))),
                    pa.array(np.append(total, n[often])),
                ],
                ["lang", "word", "following", "code", "n"],
            )

    rows = docs.mapInArrow(run, "lang string, word string, following string, code bigint, n bigint")
    return rows.groupBy("lang", "word", "following", "code").agg(F.sum("n").alias("n"))


def plan_groups(counts: DataFrame, group_suffixes: int) -> tuple[np.ndarray, list[tuple[bytes, ...]]]:
    """The group of each cell of prefixes, and the prefixes to part by their next word.

    Words are dealt into cells by hash, and cells fill one group after another. At
    most eight prefixes per group are parted; they spread over all cells.
    """
    words = counts.where("following IS NULL")
    total = words.agg(F.sum("n")).first()[0] or 0
    cells = CELLS_PER_GROUP * (total // group_suffixes + 1)
    large = F.col("n") > group_suffixes // 8
    parted = [
        tuple(x.encode() for x in row if x is not None)
        for row in counts.where(large).select("lang", "word", "following").collect()
    ]
    sizes = np.zeros(cells)
    for cell, n in words.where(~large).groupBy(F.col("code") % cells).agg(F.sum("n")).collect():
        sizes[cell] = n
    sizes += (total - sizes.sum()) / cells
    return (np.cumsum(sizes) - sizes).astype(np.int64) // group_suffixes, parted


def find_names(names: list[bytes], wanted: list[tuple[bytes, ...]]) -> np.ndarray:
    """Numbers of the ``wanted`` prefixes whose names are all in ``names``, one prefix per column."""
    number = {name: i for i, name in enumerate(names)}
    known = [[number[x] for x in prefix] for prefix in wanted if all(x in number for x in prefix)]
    return np.array(known, dtype=np.int64).T if known else np.zeros((len(wanted[0]) if wanted else 1, 0), dtype=np.int64)


def among(columns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``columns`` are also in ``wanted``."""
    if not wanted.shape[1]:
        return np.zeros(columns.shape[1], dtype=bool)
    rank, own = columns[0].astype(np.int64), wanted[0]
    for row, other in zip(columns[1:], wanted[1:]):
        base = max(int(row.max(initial=0)), int(other.max())) + 1
        different, both = np.unique(np.append(rank * base + row, own * base + other), return_inverse=True)
        rank, own = both[:len(row)], both[len(row):]
    return np.isin(rank, own)


def deal_suffixes(docs: DataFrame, groups: np.ndarray, parted: list[tuple[bytes, ...]]) -> DataFrame:
    """Per block and group of prefixes, the different suffixes with their numbers of occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            suffixes, n = merged(block.suffixes, np.ones(block.suffixes.shape[1], dtype=np.int64))
            hashes = name_hashes(block.names)
            code = prefix_code(suffixes[:2], hashes)
            for depth in range(2, DEPTH + 1):
                long = among(suffixes[:depth], find_names(block.names, [p for p in parted if len(p) == depth]))
                code[long] = prefix_code(suffixes[:depth + 1, long], hashes)
            group = groups[((code >> np.uint64(1)) % np.uint64(len(groups))).astype(np.int64)]
            order = np.argsort(group, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                used = np.zeros(len(block.names), dtype=bool)
                used[suffixes[:, own]] = True
                local = (np.cumsum(used) - 1)[suffixes[:, own]]
                names = [block.names[i] for i in np.flatnonzero(used)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(group[own[0]])], pa.int64()), pa.array([names], pa.list_(pa.binary())),
                     pa.array([pack_columns([*local, n[own]])], pa.binary())],
                    ["group", "names", "suffixes"],
                )

    return docs.mapInArrow(run, "group bigint, names array<binary>, suffixes binary")


def count_phrases(dealt: DataFrame, parted: list[tuple[bytes, ...]], min_count: int) -> DataFrame:
    """(lang, w1, w2, w3, a): phrases with ``min_count`` occurrences or more; ``w3`` is null for pairs."""
    split_pairs = [p for p in parted if len(p) == DEPTH]

    def subtrees(table: pa.Table) -> pa.Table:
        coded = table.column("names").combine_chunks().flatten().dictionary_encode()
        names, numbers = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        parts, at = [], 0
        for size, packed in zip(pa.compute.list_value_length(table.column("names")).to_pylist(), table.column("suffixes")):
            columns = unpack_columns(packed.as_py(), DEPTH + 2)
            parts.append(np.concatenate([numbers[at:at + size][columns[:-1]], columns[-1:]]))
            at += size
        suffixes = np.concatenate(parts, axis=1)
        leaves, n = merged(suffixes[:-1], suffixes[-1])
        pairs, total = merged(leaves[:DEPTH], n)
        stop = names.index(STOP) if STOP in names else -1
        # A pair parted by its third word has leaves in several groups, which are added up later.
        some = among(pairs, find_names(names, split_pairs))
        pairs, total = (x[..., (pairs[-1] != stop) & ((total >= min_count) | some)] for x in (pairs, total))
        leaves, n = (x[..., (leaves[-1] != stop) & (n >= min_count)] for x in (leaves, n))
        name = names.__getitem__
        words = [as_text([*map(name, pairs[i]), *map(name, leaves[i])]) for i in range(DEPTH)]
        third = as_text([*[None] * len(total), *map(name, leaves[DEPTH])])
        return pa.table([*words, third, pa.array(np.append(total, n))], ["lang", "w1", "w2", "w3", "a"])

    found = dealt.groupBy("group").applyInArrow(subtrees, "lang string, w1 string, w2 string, w3 string, a bigint")
    return found.groupBy("lang", "w1", "w2", "w3").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)


def collocations(
    docs: DataFrame,
    min_count: int = 10,
    top: int = 2000,
    covered_percent: int = 50,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language of ``docs`` (``lang``, ``text``).

    Words are lower-cased (A-Z), and phrases don't cross punctuation or line ends. A
    phrase that occurs ``a`` times scores ``1000000 * a * a / (l * r)``, rounded down,
    where ``l`` and ``r`` count its two parts at the cut that gives the lowest score.
    A pair is dropped if a phrase of three words around it makes up
    ``covered_percent`` of its occurrences or more. ``n`` counts all words of the
    language; rows without a language count as ``und``, those without a text not at all.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counts = written(count_prefixes(texts), "word_counts")
    groups, parted = plan_groups(counts, group_suffixes)
    phrases = written(count_phrases(deal_suffixes(texts, groups, parted), parted, min_count), "phrases")

    words = counts.where("following IS NULL")
    frequent = words.where(F.col("n") >= min_count)
    pairs, triples = phrases.where("w3 IS NULL").drop("w3"), phrases.where("w3 IS NOT NULL")

    def count_of(table: DataFrame, columns: dict[str, str], count: str, name: str) -> DataFrame:
        return table.select("lang", *(F.col(c).alias(own) for c, own in columns.items()), F.col(count).alias(name))

    def cut(k: int, left: str, right: str):
        part = [F.col(c).cast("decimal(14,0)") for c in (left, right)]
        a = F.col("a").cast("decimal(14,0)")
        made = {"top": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "bottom": part[0] * part[1]}
        score = F.call_function("div", made["top"], made["bottom"])
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    two = (
        pairs.join(count_of(frequent, {"word": "w1"}, "n", "n1"), ["lang", "w1"])
        .join(count_of(frequent, {"word": "w2"}, "n", "n2"), ["lang", "w2"])
    )
    around = (
        count_of(triples, {"w1": "w1", "w2": "w2"}, "a", "longer")
        .unionByName(count_of(triples, {"w2": "w1", "w3": "w2"}, "a", "longer"))
        .groupBy("lang", "w1", "w2")
        .agg(F.max("longer").alias("longer"))
    )
    two = two.join(around, ["lang", "w1", "w2"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))
    )
    three = (
        triples.join(count_of(frequent, {"word": "w1"}, "n", "n1"), ["lang", "w1"])
        .join(count_of(frequent, {"word": "w3"}, "n", "n3"), ["lang", "w3"])
        .join(count_of(pairs, {"w1": "w1", "w2": "w2"}, "a", "n12"), ["lang", "w1", "w2"])
        .join(count_of(pairs, {"w1": "w2", "w2": "w3"}, "a", "n23"), ["lang", "w2", "w3"])
    )
    scored = two.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", cut(1, "n1", "n2").alias("cut")).unionByName(
        three.select(
            "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a",
            F.least(cut(1, "n1", "n23"), cut(2, "n12", "n3")).alias("cut"),
        )
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
