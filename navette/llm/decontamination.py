"""Benchmark decontamination by winnowing.

A benchmark item occurs in a document where ``SPAN`` successive words of the item
do. Every stretch of ``GRAM`` words has a hash, and each stretch of ``SPAN`` words
keeps the smallest of the hashes in it as its fingerprint. Equal stretches keep
the same one, so no shared stretch of ``SPAN`` words is missed, though only about
two in seven hashes are kept. Fingerprints that benchmark and documents share
are then extended: the words around them are compared as text with those of the
items. An item of fewer than ``SPAN`` words counts where all of it occurs; its
fingerprint is its first word.

All of this is DataFrame expressions and equi-joins. Results belong to a text, not
to a row, so copies of a text meet in one group of at most as many rows as the
text has words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navette.llm.common import written
from navette.llm.quality_rules import bound

SPAN = 10
GRAM = 5
BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words_of(text: str) -> Column:
    """Words of a text column: runs of digits, letters and anything beyond ASCII, with A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), BETWEEN_WORDS), "")


def text_key(text: str) -> Column:
    """What identifies a text; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def span_fingerprints(words: Column) -> Column:
    """Fingerprints of all stretches of ``SPAN`` words: (hash, start, spans).

    ``spans`` successive stretches from word ``start`` on have the same one.
    """
    grams = F.transform(F.sequence(F.lit(1), F.array_size(words) - (GRAM - 1)), lambda i: F.xxhash64(F.slice(words, i, GRAM)))
    window = SPAN - GRAM + 1

    def least(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.array_size(hashes) - (window - 1)), lambda i: F.array_min(F.slice(hashes, i, window))
        )

    def grouped(smallest: Column) -> Column:
        changes = F.array_compact(
            F.transform(smallest, lambda h, i: F.when((i == 0) | (h != F.get(smallest, i - 1)), i))
        )
        return bound(changes, lambda starts: F.transform(starts, lambda s, i: F.struct(
            F.get(smallest, s).alias("hash"),
            s.alias("start"),
            (F.coalesce(F.get(starts, i + 1), F.array_size(smallest)) - s).alias("spans"),
        )))

    found = bound(bound(grams, least), grouped)
    return F.when(F.array_size(words) >= SPAN, found)


def word_fingerprints(words: Column) -> Column:
    """Every word as a fingerprint of what starts there, with ``spans`` 0."""
    return F.transform(words, lambda w, i: F.struct(F.xxhash64(w).alias("hash"), i.alias("start"), F.lit(0).alias("spans")))


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, size, window, hash) for every stretch of words by which an item is found."""
    size = F.least(F.array_size("words"), F.lit(SPAN))
    starts = F.sequence(F.lit(0), F.array_size("words") - size)
    windows = items.select("item_id", F.explode(F.array(words_of("text"))).alias("words")).where("size(words) > 0").select(
        "item_id", size.alias("size"), F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, size))).alias("part")
    )
    short = F.xxhash64(F.get("part", F.lit(0)))
    return windows.select(
        "item_id", "size", F.array_join("part", " ").alias("window"),
        F.when(F.col("size") < SPAN, short).otherwise(F.get(span_fingerprints(F.col("part")), F.lit(0))["hash"]).alias("hash"),
    )


def shared_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(key, start, size, window): where a window of ``items`` occurs in the text with that key."""
    prints = items.select("hash").distinct()
    # At most nine numbers: how many words the short items have.
    sizes = sorted(row["size"] for row in items.where(F.col("size") < SPAN).select("size").distinct().collect())

    def all_prints(words: Column) -> Column:
        long = F.coalesce(span_fingerprints(words), F.array().cast("array<struct<hash: bigint, start: int, spans: int>>"))
        return F.concat(long, word_fingerprints(words)) if sizes else long

    near = (
        docs.select(text_key("text").alias("key"), F.explode(bound(words_of("text"), all_prints)).alias("at"))
        .select("key", "at.*")
        .join(prints, "hash", "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "spans")).alias("near"))
    )

    def windows(words: Column) -> Column:
        def starting(start: Column, size: int) -> Column:
            return F.struct(
                start.alias("start"), F.lit(size).alias("size"), F.array_join(F.slice(words, start + 1, size), " ").alias("window")
            )

        def around(place: Column) -> Column:
            long = F.transform(F.sequence(place["start"], place["start"] + place["spans"] - 1), lambda i: starting(i, SPAN))
            short = F.array(*(starting(place["start"], size) for size in sizes))
            return F.when(place["spans"] > 0, long).otherwise(short) if sizes else long

        return F.flatten(F.transform("near", around))

    texts = docs.select(text_key("text").alias("key"), "text").join(near, "key")
    found = texts.select("key", F.explode(bound(words_of("text"), windows)).alias("w")).select("key", "w.*")
    return found.join(items.select("size", "window").distinct(), ["size", "window"], "left_semi").distinct()


def merged_spans(hits: DataFrame) -> DataFrame:
    """(key, hits): the words of each text that ``hits`` cover, as (start, end) of separate stretches."""
    order = Window.partitionBy("key").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        hits.select("key", "start", (F.col("start") + F.col("size")).alias("end"))
        .withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
        .withColumn("part", F.sum("new").over(order))
        .groupBy("key", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hits"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, hits, items) per row of ``docs``.

    ``hits`` are the stretches (start, end without the end) of words that also
    stand in an item, numbered from 0; ``items`` are the ids of these items as
    text, sorted. Both are empty for a clean document. A null text has no words. An
    item without an id marks words but is not listed, and one without words is
    never found.
    """
    items = written(item_windows(benchmark), "benchmark_windows")
    hits = written(shared_windows(docs, items), "shared_windows")
    owners = (
        hits.select("key", "size", "window").distinct()
        .join(items.select("size", "window", F.col("item_id").cast("string").alias("item")).distinct(), ["size", "window"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    found = merged_spans(hits).join(owners, "key")
    count = F.array_size(words_of("text")).cast("long")
    rows = docs.select("doc_id", text_key("text").alias("key"), count.alias("n_words")).join(found, "key", "left")
    return rows.select(
        "doc_id", "n_words",
        F.coalesce("hits", F.array().cast("array<struct<start: int, end: int>>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
