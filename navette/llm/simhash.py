"""SimHash near-duplicates: a byte-position index with count filtering.

A 64-bit fingerprint has eight bytes. Two fingerprints that differ in at most
two bits agree in at least six of them, each at its position. The index has a
posting list for every six positions and their bytes, so two fingerprints meet
in a list exactly if their count of shared positional bytes reaches that
minimum. A list holds distinct fingerprints that differ in two bytes only, so
it has at most 65,536 of them whatever the size of the corpus. Within a list,
each fingerprint looks up the partners at one or two bits' distance instead of
being compared with all others. Exact copies share one fingerprint and enter
the index once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navette.llm.common import written
from navette.llm.components import connected_components
from navette.session import new_work_dir

HASH_SEED = 42
MAX_BITS = 2
BYTES = 8
# Shingles whose bits are counted together; bounds the memory of very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as an unsigned integer.

    A-Z are lower-cased. A bit is set if it is set in over half of the shingles'
    XXH64 values, repeats included. A text with fewer words than a shingle is one
    shingle; a text without words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends, at = [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in spans), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i:i + CHUNK].view(np.uint8).reshape(-1, BYTES)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, simhash) per row; ``simhash`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            values = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "simhash"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, simhash bigint")


def posting_lists(prints: DataFrame) -> DataFrame:
    """Posting lists with two or more of the distinct fingerprints in ``prints``.

    ``free`` holds the two bytes outside the list's six positions as one number
    per fingerprint.
    """
    masks = []
    for low, high in combinations(range(BYTES), 2):
        mask = 0
        for position in set(range(BYTES)) - {low, high}:
            mask |= 0xFF << 8 * position
        mask -= (mask >> 63) << 64  # as a signed long
        masks.append(F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"), F.lit(mask).alias("mask")))
    byte = "(shiftrightunsigned(simhash, 8 * m.{0}) & 255)"
    return (
        prints.select("simhash", F.explode(F.array(*masks)).alias("m"))
        .select(
            "m.low",
            "m.high",
            F.col("simhash").bitwiseAND(F.col("m.mask")).alias("shared"),
            F.expr(f"int({byte.format('low')} | shiftleft({byte.format('high')}, 8))").alias("free"),
        )
        .groupBy("low", "high", "shared")
        .agg(F.collect_list("free").alias("free"))
        .where(F.array_size("free") > 1)
    )


def near_pairs(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of fingerprints in one posting list that differ in one or two bits."""
    flips = [1 << i for i in range(16)] + [(1 << i) | (1 << j) for i, j in combinations(range(16), 2)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("free")
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            sizes = np.diff(column.offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows, dtype=np.int64), sizes)
            keys = np.sort((row << 16) | values)
            left, right = [], []
            for flip in flips:
                partners = keys ^ flip
                at = np.minimum(np.searchsorted(keys, partners), len(keys) - 1)
                hit = (keys[at] == partners) & (keys < partners)
                left.append(keys[hit])
                right.append(partners[hit])
            a, b = np.concatenate(left), np.concatenate(right)
            low, high, shared = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)[a >> 16]
                                 for c in ("low", "high", "shared"))

            def whole(key: np.ndarray) -> np.ndarray:
                return shared | ((key & 0xFF) << 8 * low) | (((key >> 8) & 0xFF) << 8 * high)

            yield pa.RecordBatch.from_arrays([pa.array(whole(a)), pa.array(whole(b))], ["a", "b"])

    return lists.mapInArrow(run, "a bigint, b bigint")


def smallest_ids(marked: DataFrame) -> DataFrame:
    """(simhash, component_id) per distinct fingerprint of ``marked`` (``doc_id``, ``simhash``)."""
    prints = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_pairs(posting_lists(prints.select("simhash"))))
    owned = prints.join(groups, prints.simhash == groups.node, "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    smallest = owned.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return owned.join(smallest, "component").select("simhash", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, simhash, component_id) per row of ``docs``.

    Documents link if their fingerprints differ in at most two bits;
    ``component_id`` is the smallest id reachable over links, the document's own
    included. Repeated rows give repeated results. Null ids are never a
    component's id unless it has no other.
    """
    marked = written(with_fingerprints(docs, shingle_words), "simhash")
    return marked.join(smallest_ids(marked), "simhash").select("doc_id", "simhash", "component_id")


def file_ranges(counts: dict[str, int], limit: int) -> list[tuple[str | None, str | None]]:
    """Ranges (after, up to) of file names with about ``limit`` counted rows each; None is open."""
    names, ends, held = sorted(counts), [], 0
    for name, following in zip(names, names[1:]):
        held += counts[name]
        if held + counts[following] > limit:
            ends.append(name)
            held = 0
    return list(zip([None, *ends], [*ends, None]))


def keep_first(docs: DataFrame, shingle_words: int = 3, by_file: bool = False, dropped_at_once: int = 500_000) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest id.

    Only texts decide what is a copy: different texts stay even if they share an
    id or have none. Among rows with the same id any one may stay; a row without
    an id stays only if its group has no id at all.

    Rows are known by file and position, so whole texts are read but never
    shuffled: the rows to drop go to the tasks that read their files, about
    ``dropped_at_once`` at a time. ``docs`` is stored first, unless ``by_file``
    says that it is read from files as it is.
    """
    rows = docs if by_file else written(docs, "rows")
    file, row = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    place = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), file, row)
    marked = written(with_fingerprints(rows.select(place.alias("doc_id"), "text"), shingle_words), "simhash")
    copies = marked.join(smallest_ids(marked), "simhash").where("doc_id <> component_id")
    dropped = written(copies.select("doc_id.file", "doc_id.row"), "dropped")
    counts = {name: n for name, n in dropped.groupBy("file").count().collect()}

    def kept(after: str | None, end: str | None) -> DataFrame:
        own, gone = F.lit(True), F.lit(True)
        if after:
            own, gone = own & (F.col("_metadata.file_path") > after), gone & (F.col("file") > after)
        if end:
            own, gone = own & (F.col("_metadata.file_path") <= end), gone & (F.col("file") <= end)
        here = rows.where(own).select(F.struct("*").alias("doc"), file, row)
        return here.join(F.broadcast(dropped.where(gone)), ["file", "row"], "left_anti").select("doc.*")

    ranges = file_ranges(counts, dropped_at_once)
    if len(ranges) == 1:
        return kept(*ranges[0])
    # One range after the other, so that only one list of dropped rows is in memory.
    path = new_work_dir(docs.sparkSession, "first")
    for after, end in ranges:
        kept(after, end).write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(docs.schema).parquet(path)
