"""The whole pipeline on a small table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from chargewatch.session import prepare


def test_copies_with_four_fifths_in_common_are_dropped(spark):
    words = [f"word{i}" for i in range(104)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:86])), (3, " ".join(words[:70]))], "doc_id long, text string")  # 82 and 66 of 100 shingles
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id < 3"), "").collect()) == [1]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id <> 2"), "").count() == 2


def test_each_stage_keeps_the_columns(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.landed(stage(spark, docs, folder), "stage")
        assert out.columns == docs.columns
        assert out.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        docs = out
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] == sizes[4] > 0
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == sizes[4]


def test_long_texts_go_to_python_in_small_batches(spark):
    """Memory of a task follows the bytes of a batch, not 10,000 texts of any length."""
    prepare(spark)
    docs = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"]) for b in batches), "n long").collect()
    assert sum(row.n for row in sizes) > 20_000_000 - 1
    assert max(row.n for row in sizes) < 5 << 20
