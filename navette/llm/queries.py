"""The corpus operators applied to the whole tables of a source folder.

Every function takes (spark, source_dir) and returns one row per document,
piece, use or hit; nothing is limited or sampled except where a model is
fitted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navette.llm import (
    collocations,
    decontamination,
    language,
    mixing,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    suffix_dedup,
    toxicity,
)
from navette.llm.common import fold, read_table
from navette.session import join_path


def tokenizer_file() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return join_path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, source_dir, "documents"), tokenizer_file())


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets found in each document, with their positions."""
    docs = read_table(spark, source_dir, "documents")
    return secrets.scan(docs, secrets.learn(docs))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each use of a document in the mixed sequence: its source's weight, block and order."""
    mixed = mixing.mix(read_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_copy", "mix_tokens", "mix_weight", "mix_block", "mix_order")


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = read_table(spark, source_dir, "documents")
    rules = quality_rules.learn_rules(docs, read_table(spark, source_dir, "labels"))
    return quality_rules.judge(docs.select("doc_id", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents hold."""
    return suffix_dedup.remove_repeats(read_table(spark, source_dir, "documents")).drop("kept")


def with_prediction(scored: DataFrame, folds: int, held: int, cut: float) -> DataFrame:
    """Scores with whether the document was held out of the training, and the class at ``cut``."""
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), folds) == held).alias("held_out"),
        "score",
        (F.col("score") >= cut).cast("int").alias("predicted"),
    )


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is good text; a third of the labels is held out."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    model = quality_classifier.learn(docs, labels, fold(F.col("doc_id"), 3) != 1)
    return with_prediction(quality_classifier.score(docs, model), 3, 1, 0.5)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    model = toxicity.learn(docs, labels, fold(F.col("doc_id"), 4) != 2)
    return with_prediction(toxicity.score(docs, model), 4, 2, 0.3)


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language; a fifth of the documents is held out."""
    docs = read_table(spark, source_dir, "documents")
    model = language.learn(docs, fold(F.col("doc_id"), 5) != 0)
    held = (fold(F.col("doc_id"), 5) == 0).alias("held_out")
    return language.identify(docs, model).select("doc_id", held, "lang_pred", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def mine_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, source_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark too, and in how many of its items."""
    docs, items = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    lengths = F.transform("hits", lambda h: h["end"] - h["start"])
    hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.array_size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.array_size("hits") > 0).alias("contaminated"),
    )
