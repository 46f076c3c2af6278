"""Removal of passages repeated across documents, with suffix arrays.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document
with a smaller id. Every such string is routed by its smallest hashed 24-byte
gram, its anchor, so equal strings meet in one shard. Texts lie in blocks of
about a megabyte, and only two things leave a block: the hashes of its anchors,
and then the short stretches around anchors that other documents have too. Equal
stretches of a block travel once, so many copies of a text don't crowd a shard.
An anchor with very many different stretches, such as a licence line in all kinds
of texts, is split: its strings are routed one by one by their own hash, so that
equal strings still meet while the others spread over all shards.

A shard sorts the suffixes of its stretches by induced sorting. Suffixes that
share ``LENGTH`` bytes with their neighbour are one group; the smallest document
of each group keeps the string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navette.llm.common import written
from navette.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 50
GRAM = 24
BLOCK_BYTES = 1 << 20
SHARD_BLOCKS = 4
# Bytes sorted at once in a shard; stretches of one anchor stay together.
SORT_BYTES = 4 << 20
# Different stretches beyond which an anchor is split, and how many of them in one block are worth counting.
CROWD = 50_000
COUNTED = 8
NO_ID = np.iinfo(np.int64).max


def to_blocks(docs: DataFrame) -> DataFrame:
    """Texts as compressed UTF-8 in rows of about ``BLOCK_BYTES``; a longer text has a row of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            sizes = [len(t) for t in texts]
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int32())),
                 pa.array([pack(b"".join(texts))], pa.binary())], ["ids", "sizes", "data"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                if texts and size + len(data) > BLOCK_BYTES:
                    yield block()
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(data)
                size += len(data)
        if texts:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "ids array<bigint>, sizes array<int>, data binary")
    return rows.withColumn("block", F.monotonically_increasing_id())


def anchors(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``LENGTH``-byte strings with one anchor: its hash, document row, first and last start.

    Starts are positions in ``data``; no string crosses documents.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none, none, none
    words = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    grams = len(data) - GRAM + 1
    hashes = words[:grams] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(31)
    hashes += words[8:grams + 8]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(30)
    hashes += words[16:grams + 16]
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(32)
    # Smallest hash over the grams of each string, doubling the span at each step.
    span, least = 1, hashes
    while 2 * span <= LENGTH - GRAM + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = LENGTH - GRAM + 1 - span
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(sizes)), sizes)[: len(least)]
    whole = np.arange(len(least)) + LENGTH <= ends[doc]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new & whole)
    closes = np.ones(len(least), dtype=bool)
    closes[:-1] = new[1:] | ~whole[1:]
    last = np.flatnonzero(closes & whole)
    return least[first], doc[first], first, last


def string_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the ``LENGTH``-byte strings at ``starts``."""
    words = np.ndarray(max(0, len(data) - 7), dtype="<u8", buffer=data, strides=(1,))
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        hashes = (hashes ^ words[starts + offset]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def read_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, sizes and ids of a block; a missing id sorts after all others."""
    data = np.frombuffer(zstandard.decompress(row["data"]), dtype=np.uint8)
    ids = np.array([NO_ID if i is None else i for i in row["ids"]], dtype=np.int64)
    return data, np.array(row["sizes"], dtype=np.int64), ids


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) % np.uint64(shards)).astype(np.int64)


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the rows of its keys, in the order of the keys."""
    own = shard_of(keys, shards)
    order = np.argsort(own, kind="stable")
    bounds = np.flatnonzero(np.diff(own[order])) + 1
    for rows in np.split(order, bounds) if len(keys) else ():
        yield int(own[rows[0]]), rows


def anchor_hashes(blocks: DataFrame, shards: int) -> DataFrame:
    """Per block and shard, 32 bits of each different anchor, and whether two of the block's documents have it.

    ``crowds`` has the positions of anchors with ``COUNTED`` or more different
    stretches in the block, then how many each has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, sizes, _ = read_block(row)
                keys, doc, begin, last = anchors(data, sizes)
                different, first = np.unique(keys, return_index=True)
                low = np.full(len(different), len(sizes))
                at = np.searchsorted(different, keys)
                np.minimum.at(low, at, doc)
                several = np.zeros(len(different), dtype=bool)
                several[at[doc != low[at]]] = True
                # A stretch is known by its first and last string, which cover it.
                busy = np.flatnonzero(np.bincount(at, minlength=len(different))[at] >= COUNTED)
                edges = np.stack([at[busy].astype(np.uint64), string_hashes(data, begin[busy]), string_hashes(data, last[busy])])
                crowd = np.bincount(np.unique(edges, axis=1)[0].astype(np.int64), minlength=len(different))
                out = []
                for shard, r in by_shard(different, shards):
                    crowded = np.flatnonzero(crowd[r] >= COUNTED)
                    out.append((shard, row["block"], different[r].astype(np.uint32).tobytes(), np.packbits(several[r]).tobytes(),
                                np.concatenate([crowded, crowd[r][crowded]]).astype("<u4").tobytes()))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("shard", "block", "hashes", "several", "crowds"), r)) for r in out],
                    pa.schema([("shard", pa.int32()), ("block", pa.int64()),
                               *((name, pa.binary()) for name in ("hashes", "several", "crowds"))]))

    return blocks.mapInArrow(run, "shard int, block bigint, hashes binary, several binary, crowds binary")


def shared_anchors(hashes: DataFrame, crowd: int) -> DataFrame:
    """Per block and shard, a bit for each anchor: whether another document has it.

    ``split`` has a bit for each anchor too: whether it has more than ``crowd``
    different stretches. It is empty where none has.
    """

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        parts = [np.frombuffer(row["hashes"], dtype=np.uint32) for row in rows]
        values, at, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        several = [np.unpackbits(np.frombuffer(r["several"], dtype=np.uint8), count=len(p)) for r, p in zip(rows, parts)]
        shared = times > 1
        shared[at[np.concatenate(several) > 0]] = True
        bounds = np.cumsum([len(p) for p in parts])[:-1]
        masks = np.split(shared[at], bounds)
        weights = [np.ones(len(p)) for p in parts]
        for row, own in zip(rows, weights):
            crowded, count = np.frombuffer(row["crowds"], dtype="<u4").reshape(2, -1)
            own[crowded] = count
        splits = np.split((np.bincount(at, np.concatenate(weights)) > crowd)[at], bounds)
        kept = [i for i, m in enumerate(masks) if m.any()]
        return pa.table({
            "block": pa.array([rows[i]["block"] for i in kept], pa.int64()),
            "shard": pa.array([rows[i]["shard"] for i in kept], pa.int32()),
            "mask": pa.array([np.packbits(masks[i]).tobytes() for i in kept], pa.binary()),
            "split": pa.array([np.packbits(splits[i]).tobytes() if splits[i].any() else b"" for i in kept], pa.binary()),
        })

    return hashes.groupBy("shard").applyInArrow(run, "block bigint, shard int, mask binary, split binary")


def pack_columns(columns: list[np.ndarray]) -> bytes:
    """Equally long columns of whole numbers, as compressed differences, byte by byte of the same rank."""
    steps = np.diff(np.stack(columns).astype("<i8"), axis=1, prepend=0)
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def unpack_columns(data: bytes, columns: int) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(raw.T).view("<i8").reshape(columns, -1), axis=1)


def stretches(blocks: DataFrame, shards: int) -> DataFrame:
    """Per block and shard, the different stretches around shared anchors, and where each occurs.

    The strings of a split anchor are stretches of their own, with their hash as anchor.
    ``kinds`` packs each stretch's size and 32 bits of its anchor; ``places``
    packs each occurrence's stretch, document id and start in the block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for row in batch.to_pylist():
                data, sizes, ids = read_block(row)
                keys, doc, first, last = anchors(data, sizes)
                different = np.unique(keys)
                masks = {m["shard"]: m for m in row["masks"]}
                shared, split = np.zeros((2, len(different)), dtype=bool)
                for shard, rows in by_shard(different, shards):
                    for name, bits in (("mask", shared), ("split", split)):
                        if shard in masks and masks[shard][name]:
                            bits[rows] = np.unpackbits(np.frombuffer(masks[shard][name], dtype=np.uint8), count=len(rows))
                at = np.searchsorted(different, keys)
                whole, parted = np.flatnonzero((shared & ~split)[at]), np.flatnonzero((shared & split)[at])
                strings = last[parted] - first[parted] + 1
                single = np.arange(strings.sum()) + np.repeat(first[parted] - np.cumsum(strings) + strings, strings)
                keys = np.concatenate([keys[whole], string_hashes(data, single)])
                doc = np.concatenate([doc[whole], np.repeat(doc[parted], strings)])
                first, last = np.concatenate([first[whole], single]), np.concatenate([last[whole], single])
                raw = data.tobytes()
                for shard, rows in by_shard(keys, shards):
                    found: dict[bytes, int] = {}
                    anchor = []
                    for start, end, key in zip(first[rows].tolist(), last[rows].tolist(), keys[rows].astype(np.uint32).tolist()):
                        anchor.append((found.setdefault(raw[start:end + LENGTH], len(found)), key))
                    which = np.array([i for i, _ in anchor])
                    kinds = np.array([len(t) for t in found]), np.array(list(dict(anchor).values()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard], pa.int32()), pa.array([row["block"]], pa.int64()),
                         *(pa.array([x], pa.binary()) for x in (
                             pack(b"".join(found)), pack_columns(list(kinds)), pack_columns([which, ids[doc[rows]], first[rows]])))],
                        ["shard", "block", "texts", "kinds", "places"])

    return blocks.mapInArrow(run, "shard int, block bigint, texts binary, kinds binary, places binary")


def first_owners(texts: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For each start in the joined ``texts``, the smallest owner of the ``LENGTH``-byte string there."""
    joined = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    array = suffix_array(joined, LENGTH)
    group = np.cumsum(~common_prefixes(joined, array, LENGTH)[array]) - 1
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(joined))
    owner = np.where(left >= LENGTH, np.repeat(owners, sizes), NO_ID)[array]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    result = np.empty(len(joined), dtype=np.int64)
    result[array] = np.minimum.reduceat(owner, starts)[group]
    return result


def repeated_spans(found: DataFrame) -> DataFrame:
    """Per block, (start, end) of strings that a document with a smaller id has too."""

    def run(table: pa.Table) -> pa.Table:
        texts: dict[bytes, int] = {}
        anchor, places = [], []
        for i, row in enumerate(table.to_pylist()):
            data, at, own = zstandard.decompress(row["texts"]), 0, []
            sizes, keys = unpack_columns(row["kinds"], 2).tolist()
            for size, key in zip(sizes, keys):
                own.append(texts.setdefault(data[at:at + size], len(texts)))
                if len(texts) > len(anchor):
                    anchor.append(key)
                at += size
            stretch, doc_id, start = unpack_columns(row["places"], 3)
            places.append([np.full(len(stretch), i), np.array(own)[stretch], doc_id, start])
        block, which, doc_id, start = (np.concatenate(x) for x in zip(*places))
        owners = np.full(len(texts), NO_ID)
        np.minimum.at(owners, which, doc_id)
        # Sort the stretches some megabytes at a time, never parting those of one anchor.
        names = list(texts)
        order = np.argsort(anchor, kind="stable").tolist()
        offsets, smallest, at = np.zeros(len(names), dtype=np.int64), [], 0
        chunk, size = [], 0
        for n, i in enumerate(order):
            chunk.append(i)
            offsets[i] = at
            at += len(names[i])
            size += len(names[i])
            if n + 1 == len(order) or size > SORT_BYTES and anchor[order[n + 1]] != anchor[i]:
                smallest.append(first_owners([names[j] for j in chunk], owners[chunk]))
                chunk, size = [], 0
        least = np.concatenate(smallest)
        strings = np.array([len(t) - LENGTH + 1 for t in names])
        spans = []
        for part in np.array_split(np.arange(len(which)), len(which) // 200_000 + 1):
            n = strings[which[part]]
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            own = np.repeat(part, n)
            gone = least[offsets[which[own]] + inside] < doc_id[own]
            opens = gone & np.concatenate([[True], ~gone[:-1] | (own[1:] != own[:-1])])
            closes = gone & np.concatenate([~gone[1:] | (own[1:] != own[:-1]), [True]])
            a, b = np.flatnonzero(opens), np.flatnonzero(closes)
            spans.append(np.stack([block[own[a]], start[own[a]] + inside[a], start[own[a]] + inside[b] + LENGTH], axis=1))
        spans_of = np.concatenate(spans)
        spans_of = spans_of[np.argsort(spans_of[:, 0], kind="stable")]
        rows, first = np.unique(spans_of[:, 0], return_index=True)
        pieces = [p[:, 1:].astype("<i4").tobytes() for p in np.split(spans_of, first[1:])] if len(rows) else []
        return pa.table({"block": table["block"].take(pa.array(rows, pa.int64())), "spans": pa.array(pieces, pa.binary())})

    return found.groupBy("shard").applyInArrow(run, "block bigint, spans binary")


def remove_spans(blocks: DataFrame) -> DataFrame:
    """Per document, what is left of its text."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, sizes, _ = read_block(row)
                spans = np.frombuffer(b"".join(row["spans"] or ()), dtype="<i4").reshape(-1, 2)
                starts = np.cumsum(sizes) - sizes
                depth = np.bincount(spans[:, 0], minlength=len(data) + 1)
                depth -= np.bincount(spans[:, 1], minlength=len(data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                kept, removed, runs = [], [], []
                for start, size in zip(starts.tolist(), sizes.tolist()):
                    own = gone[start:start + size]
                    n = int(own.sum())
                    removed.append(n)
                    runs.append(int(own[0]) + int((own[1:] & ~own[:-1]).sum()) if n else 0)
                    kept.append((data[start:start + size][~own] if n else data[start:start + size]).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                     pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())], names)

    return blocks.mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )


def dealt(blocks: DataFrame, shards: int, crowd: int = CROWD) -> DataFrame:
    """The stretches that documents of ``blocks`` may share, dealt to ``shards`` shards."""
    masks = shared_anchors(anchor_hashes(blocks, shards), crowd).groupBy("block").agg(
        F.collect_list(F.struct("shard", "mask", "split")).alias("masks")
    )
    return stretches(blocks.join(masks, "block"), shards)


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) per row of ``docs``.

    ``kept`` holds the bytes that stay. A null text counts as empty. Rows that
    share an id don't remove each other's text; a row without an id counts as
    the last document. ``crowd`` only says when an anchor's work is split.
    """
    blocks = written(to_blocks(docs), "blocks")
    spans = repeated_spans(dealt(blocks, blocks.count() // SHARD_BLOCKS + 1, crowd))
    return remove_spans(blocks.join(spans.groupBy("block").agg(F.collect_list("spans").alias("spans")), "block", "left"))
