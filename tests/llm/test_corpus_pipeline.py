"""The corpus pipeline, stage by stage, on a small table."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F
from navette.llm import mixing, packing
from navette.llm.common import read_table, written
from navette.llm.queries import tokenizer_file


def test_stages_keep_the_columns_and_clean_documents(spark, sf0001):
    own = {"n_words": F.lit(-1), "kept": F.lit("mine"), "mix_weight": F.lit("mine"), "_place": F.lit("mine")}
    docs = written(read_table(spark, sf0001, "documents").withColumns(own), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf0001)
        assert found.columns == docs.columns, name
        assert found.count() > docs.count() / 2, name
        docs = written(found, name)
    assert docs.select(*own).distinct().collect() == [(-1, "mine", "mine", "mine")]
    assert docs.where("text RLIKE 'AKIA[A-Z0-9]{16}'").isEmpty()
    pieces = corpus_pipeline.run(spark, sf0001)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_mixed_documents_are_stored_and_packed_in_mixed_order(spark, sf0001, tmp_path):
    docs = read_table(spark, sf0001, "documents")
    mixed = [r.doc_id for r in mixing.mix(docs).orderBy("mix_block", "mix_order").collect()]
    stored = written(corpus_pipeline.mix_sources(spark, docs, sf0001), "mixed")
    assert [r.doc_id for r in stored.orderBy("_metadata.file_path", "_metadata.row_index").collect()] == mixed

    # Spark reads the larger file first.
    for name, first, last in (("a", 0, 100), ("b", 100, 3000)):
        rows = spark.range(first, last, 1, 1).selectExpr("id AS doc_id", "repeat('a ', 500) AS text")
        rows.write.parquet(str(tmp_path / f"part={name}"))
    pieces = packing.pack(spark.read.parquet(str(tmp_path)), tokenizer_file(), by_file=True).orderBy("doc_id").collect()
    places = [r.sequence_id for r in pieces]
    assert len(places) == 3000 and places == sorted(places)
