"""The whole pipeline over documents with odd rows added; the added texts, addresses included, are made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from clickcredit.llm.byte_bpe import default_ranks
from clickcredit.llm.common import read_table


def _write(spark, folder, documents, data_root):
    documents.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, f"{data_root}/sf0.001", name).write.parquet(f"{folder}/{name}.parquet")


def test_pipeline_keeps_one_clean_copy_of_each_document(spark, data_root, scratch_dir):
    documents = read_table(spark, f"{data_root}/sf0.001", "documents")
    texts = [row.text for row in documents.orderBy("doc_id").where("text is not null").limit(40).collect()]
    passage = max((row.text for row in read_table(spark, f"{data_root}/sf0.001", "benchmark").collect() if row.text), key=len)
    odd = [(-1, None), (-2, ""), (-3, " \n"), (-4, "a " * 20_000), (-5, f"{texts[0]} {passage} {texts[1]}"), (-6, "\n".join(texts)), (-7, f"{texts[2]} {texts[3]} ann.b@mail.example.com {texts[4]}")]
    added = spark.createDataFrame(odd, "doc_id long, text string")
    copies = documents.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    _write(spark, scratch_dir, documents.unionByName(copies).unionByName(documents.limit(5)).unionByName(added, allowMissingColumns=True), data_root)

    ranks = {i: token for token, i in default_ranks().items()}
    found = [(row.doc_id, b"".join(ranks[i] for i in np.frombuffer(row.tokens, "<u4").tolist()).decode()) for row in corpus_pipeline.run(spark, scratch_dir).collect()]
    ids = [doc_id % 1_000_000 for doc_id, _ in found if doc_id >= 0]
    assert len(ids) == len(set(ids)) > documents.count() / 2
    assert not {-1, -2, -3, -4, -5} & {doc_id for doc_id, _ in found}
    assert not any("ann.b@mail.example.com" in text for _, text in found)


def test_pipeline_of_an_empty_table_is_empty(spark, data_root, scratch_dir):
    _write(spark, scratch_dir, read_table(spark, f"{data_root}/sf0.001", "documents").limit(0), data_root)
    assert corpus_pipeline.run(spark, scratch_dir).isEmpty()
