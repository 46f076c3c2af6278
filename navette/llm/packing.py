"""Packing tokenized documents into fixed-length sequences by cutting stock.

A document of more than one sequence gives whole sequences and a rest. The
lengths of all rests make a histogram, and a linear program over patterns (how
many rests of each length share a sequence) minimises the number of sequences.
Column generation builds the patterns: a knapsack dynamic program over the
duals finds those that still improve the solution. The pattern counts are
rounded down, what is left is packed greedily, and the rests of each length,
ranked by document, take the places of the patterns in order.

Only the histogram, which has a few hundred entries at any scale, comes to the
driver.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navette.llm.common import written

SEQUENCE_TOKENS = 4096
END_ID = 2
# Distinct words whose ids a task remembers (about 250 bytes each).
CACHED_WORDS = 700_000
# Bytes of text tokenized together, and words that the tokenizer gets as one text.
SLICE_BYTES = 4 << 20
WORDS_AT_ONCE = 1000


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes, with remembered words.

    The vocabulary splits text at white space and never merges across it, so the
    ids of a text are those of its words: each different word of a batch is looked
    up once, and the words' ids are put together in one step. Letters and the marks
    after them are two parts. Words of Latin letters need no other preparation than
    lower case, so many go through the tokenizer as one text, which is cut again
    after each token that ends a word. Texts that may name a special token are
    encoded whole.
    """

    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?@\[-`{-~]*)")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = Tokenizer.from_str(definition)
        self.letters.normalizer = None
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), as_bytes])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of each of ``words``, which consist of lower-case Latin letters."""
        texts = [" ".join(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        found = self.letters.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, dtype="<u4") for x in found])
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        data = ids.tobytes()
        return [data[i:j] for i, j in zip([0, *ends], ends)]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``."""
        known, plain, stems, parts = self.known, {}, set(), set()
        for word in words:
            match = self.PLAIN.fullmatch(word)
            if match:
                stem, mark = match[1].lower(), match[2]
                plain[word] = stem, mark
                stems.add(stem)
                parts.add(mark)
            else:
                parts.add(word)
        for new, encode in ((stems, self.encode_letters), (parts, self.encode_parts)):
            missing = [part for part in new if part not in known]
            if missing:
                known.update(zip(missing, encode(missing), strict=True))
        for word, (stem, mark) in plain.items():
            known[word] = known[stem] + known[mark]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each of ``texts``, none of which is null."""
        whole = pa.compute.match_substring(texts, "<|")
        spaced = pa.compute.replace_substring(pa.compute.if_else(whole, "", texts), "\n", " ")
        words = pa.compute.split_pattern(spaced, " ")
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        new = [word for word in different if word not in self.known]
        if new:
            self.learn(new)
        found = [self.known[word] for word in different]
        sizes = np.array([len(ids) // 4 for ids in found], dtype=np.int64)
        begin = np.cumsum(sizes) - sizes
        word = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[word]))
        places = np.arange(ends[-1]) + np.repeat(begin[word] - ends[:-1], sizes[word])
        data = np.frombuffer(b"".join(found), dtype="<u4")[places].tobytes()
        bounds = (4 * ends[words.offsets.to_numpy() - words.offsets[0].as_py()]).tolist()
        return [
            self.encode_parts([texts[i].as_py()])[0] if special else data[start:end]
            for i, (special, start, end) in enumerate(zip(whole.to_pylist(), bounds, bounds[1:]))
        ]


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with about ``size`` bytes of text each; a longer text is a part of its own."""
    total = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end


def pieces(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Documents cut every 4,096 tokens, with the CRC-32 of each piece's ids.

    Each text's ids are followed by the end id; a null text counts as empty.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([END_ID], dtype="<u4").tobytes()
    step = 4 * SEQUENCE_TOKENS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = WordTokenizer(definition)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                rows, starts, lengths, sums, totals = [], [], [], [], []
                for row, ids in enumerate(tokenizer.encode(pa.compute.fill_null(part.column("text"), ""))):
                    ids += end
                    for i in range(0, len(ids), step):
                        piece = ids[i:i + step]
                        rows.append(row)
                        starts.append(i // 4)
                        lengths.append(len(piece) // 4)
                        sums.append(zlib.crc32(piece))
                        totals.append(len(ids) // 4)
                longs = [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), *longs],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    )


# Lengths are planned in steps: every length to 64, then every 8th to 1,024, then every 16th.
FINE, MIDDLE = 64, 1024


def planned_size(length):
    """``length`` rounded up to the next planned size; takes a column."""
    step = F.when(length <= FINE, 1).when(length <= MIDDLE, 8).otherwise(16)
    return (F.ceil(length / step) * step).cast("int")


def best_patterns(sizes: np.ndarray, values: np.ndarray, capacity: int, limit: int = 60) -> tuple[float, list]:
    """Knapsack over ``sizes`` with repetition: the best value, and patterns worth over 1.

    One table of best values gives, for each size, the best pattern that holds it.
    """
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    order = np.argsort(sizes)
    small, worth = sizes[order], np.maximum(values[order], 0)
    for room in range(1, capacity + 1):
        n = np.searchsorted(small, room, side="right")
        best[room] = best[room - 1]
        if n:
            totals = worth[:n] + best[room - small[:n]]
            top = int(totals.argmax())
            if totals[top] > best[room] + 1e-12:
                best[room], choice[room] = totals[top], top
    with_size = worth + best[capacity - small]
    found = []
    for lead in np.argsort(-with_size)[:limit]:
        if with_size[lead] <= 1 + 1e-7:
            break
        pattern = np.zeros(len(sizes))
        pattern[order[lead]] += 1
        room = capacity - small[lead]
        while room > 0:
            if choice[room] < 0:
                room -= 1
                continue
            pattern[order[choice[room]]] += 1
            room -= small[choice[room]]
        found.append(pattern)
    return float(best[capacity]), found


def solve_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, start: np.ndarray, gap: float = 5e-4, max_rounds: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, by column generation from the patterns ``start``.

    A revised simplex method keeps a feasible solution throughout; it ends when
    the bound from the knapsack shows it within ``gap`` of the least number of
    sequences, or after ``max_rounds`` price rounds.
    """
    m = len(sizes)
    # Each size alone in its sequences, and the right to hold more pieces than there are.
    basis = np.diag((capacity // sizes).astype(float))
    cost = np.ones(m)
    inverse = np.diag(1 / np.diag(basis))
    # Slightly uneven demands keep the simplex method from standing still.
    level = inverse @ (demand * (1 + 1e-7 * np.arange(1, m + 1) / m))
    pool = np.concatenate([-np.eye(m), start])
    prices = np.concatenate([np.zeros(m), np.ones(len(start))])
    for _ in range(max_rounds):
        for _ in range(10 * m):
            gain = pool @ (cost @ inverse) - prices
            enter = int(gain.argmax())
            column = inverse @ pool[enter]
            usable = column > 1e-9
            if gain[enter] < 1e-7 or not usable.any():
                break
            ratios = np.where(usable, level / np.where(usable, column, 1), np.inf)
            leave = int(ratios.argmin())
            pivot = inverse[leave] / column[leave]
            level = np.maximum(level - column * ratios[leave], 0)
            level[leave] = ratios[leave]
            inverse -= np.outer(column, pivot)
            inverse[leave] = pivot
            basis[:, leave], cost[leave] = pool[enter], prices[enter]
        top, found = best_patterns(sizes, cost @ inverse, capacity)
        if not found or 1 - 1 / top < gap:
            break
        pool, prices = np.concatenate([pool, found]), np.concatenate([prices, np.ones(len(found))])
    real = cost > 0
    return basis.T[real], level[real]


def largest_first(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns filled with the largest pieces that fit, each repeated for as long as its pieces last."""
    left = dict(sorted(counts.items(), reverse=True))
    plan = []
    while any(left.values()):
        room, shape = capacity, {}
        for size, n in left.items():
            take = min(n, room // size)
            if take:
                shape[size] = take
                room -= take * size
        times = min(left[size] // n for size, n in shape.items())
        plan.append((shape, times))
        for size, n in shape.items():
            left[size] -= n * times
    return plan


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[dict[int, int], int]]:
    """Patterns ({size: pieces}, sequences) that hold exactly ``counts`` pieces of each size."""
    plan: list[tuple[dict[int, int], int]] = []
    left = dict(counts)
    part = [s for s in left if s < capacity]
    if part:
        sizes = np.array(part)
        start = np.array([[shape.get(s, 0) for s in part] for shape, _ in largest_first({s: left[s] for s in part}, capacity)])
        demand = np.array([left[s] for s in part], dtype=float)
        patterns, used = solve_patterns(sizes, demand, capacity, start)
        for i in np.argsort(-used):
            shape = {part[j]: int(round(patterns[i, j])) for j in np.flatnonzero(patterns[i] > 0.5)}
            times = min([int(used[i] + 1e-6), *(left[s] // n for s, n in shape.items())])
            if times > 0:
                plan.append((shape, times))
                for s, n in shape.items():
                    left[s] -= n * times
    return plan + largest_first(left, capacity)


def places(plan: Iterable[tuple[dict[int, int], int]]) -> list[tuple[int, list[int], list[int], list[int]]]:
    """Per size: from which rank on a pattern applies, pieces per sequence, and first sequence."""
    table: dict[int, tuple[list[int], list[int], list[int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for shape, times in plan:
        for size, n in shape.items():
            ranks, per, first = table.setdefault(size, ([], [], []))
            ranks.append(taken.get(size, 0))
            per.append(n)
            first.append(sequence)
            taken[size] = taken.get(size, 0) + n * times
        sequence += times
    return [(size, *columns) for size, columns in table.items()]


def pack(docs: DataFrame, tokenizer_file: str, by_file: bool = False) -> DataFrame:
    """Where each piece of each document lies: one row per piece.

    Adds ``sequence_id`` and ``offset``, the piece's first position in its
    sequence, to the columns of ``pieces``. Repeated rows are packed as separate
    documents; an empty table gives no rows. Pieces of one size take their
    places in the order of the rows; with ``by_file``, for ``docs`` read from
    files, that is the order of file names and of the rows in each file, however
    Spark deals the files to its tasks.
    """
    if by_file:
        place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        cut = pieces(docs.select(place.alias("doc_id"), "text"), tokenizer_file)
        cut = cut.select("doc_id.*", *cut.columns[1:])
    else:
        cut = pieces(docs, tokenizer_file).withColumns({"file": F.lit(""), "row": F.monotonically_increasing_id()})
    stored = written(cut.withColumn("size", planned_size(F.col("length"))), "pieces")
    counts = {size: n for size, n in stored.groupBy("size").count().collect()}
    # Rows of one size are ranked cell by cell, so that a common length is no single task.
    run = int(sum(counts.values()) ** 0.5) + 1
    ranked = stored.withColumn("cell", F.struct("file", F.floor(F.col("row") / run).alias("run")))
    before = ranked.groupBy("size", "cell").count().select(
        F.col("size").alias("_size"),
        F.col("cell").alias("_cell"),
        (F.sum("count").over(Window.partitionBy("size").orderBy("cell")) - F.col("count")).alias("before"),
    )
    inside = F.row_number().over(Window.partitionBy("size", "cell").orderBy("row", "start"))
    ranked = ranked.withColumn("inside", inside).join(
        before, (F.col("size") == F.col("_size")) & (F.col("cell") == F.col("_cell"))
    )
    table = docs.sparkSession.createDataFrame(
        places(plan_sequences(counts)),
        "planned int, ranks array<bigint>, per array<bigint>, first array<bigint>",
    )
    rank = F.col("before") + F.col("inside") - 1
    # The table has at most a few hundred sizes and patterns, whatever the input.
    placed = ranked.join(F.broadcast(table), F.col("size") == F.col("planned")).withColumn("rank", rank)
    at = F.array_size(F.filter("ranks", lambda r: r <= F.col("rank"))) - 1
    sequence = F.get("first", at) + F.floor((F.col("rank") - F.get("ranks", at)) / F.get("per", at))
    running = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, 0)
    )
    return placed.withColumn("sequence_id", sequence.cast("long")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (running - F.col("length")).alias("offset"),
    )
