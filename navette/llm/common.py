"""Helpers shared by the corpus operators: reading, written tables, labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navette.session import join_path, new_work_dir

# Words are runs of anything but ASCII white space.
SPACE_CLASS = "[\\x20\\x09-\\x0D]"
WORD_CLASS = "[^\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a source folder."""
    return spark.read.parquet(join_path(source_dir, f"{name}.parquet"))


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored in the shared working folder and read back.

    Cuts the lineage and keeps the rows available after an executor is lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, used: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with plain names for all columns but the ``used`` ones, and the columns that restore it.

    An operator can then add columns of any name without touching those of the table.
    """
    own = {c: c if c in used else f"column_{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*(F.col(f"`{c}`").alias(name) for c, name in own.items()))
    return renamed, [F.col(name).alias(c) for c, name in own.items()]


def fold(doc_id: Column, folds: int) -> Column:
    """Remainder of the CRC-32 of the id's text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def first_by_hash(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those with the smallest hash of ``key``: a repeatable random sample."""
    return rows.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(limit)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int
) -> DataFrame:
    """``docs`` rows of at most ``per_class`` labelled ids of each class, with the label.

    ``learn`` says which label rows may be learned from. The sample of ids is
    bounded by ``2 * per_class`` rows, which is what makes its broadcast safe.
    """
    usable = labels.where(learn).select("doc_id", F.col(label).cast("int").alias("label"))
    ids = first_by_hash(usable.where("label = 0"), "doc_id", per_class).unionByName(
        first_by_hash(usable.where("label = 1"), "doc_id", per_class)
    )
    return docs.join(F.broadcast(ids.dropDuplicates(["doc_id"])), "doc_id")
