"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. It is
written as Parquet and read back as the next stage's documents, so a lost
executor never repeats an earlier stage. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from navette.llm import mixing, packing, quality_rules, secrets, simhash
from navette.llm.common import read_table, set_aside, written
from navette.llm.queries import tokenizer_file


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rules = quality_rules.learn_rules(docs, read_table(spark, source_dir, "labels"))
    rows, columns = set_aside(docs, ("doc_id", "text"))
    return quality_rules.judge(rows, rules).where("kept").select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash.keep_first(docs, shingle_words=3, by_file=True)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark."""
    return secrets.redact(docs, secrets.learn(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as the mixture uses it, at least once, in the order of the mixed sequence."""
    rows, columns = set_aside(docs, ("doc_id", "text", "source"))
    return mixing.mix(rows).orderBy("mix_block", "mix_order").select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, tokenizer_file(), by_file=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, source_dir), name)
    return STAGES[-1][1](spark, docs, source_dir)
