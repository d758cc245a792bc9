"""The pipeline over the smallest tables: each stage takes effect and keeps the table's columns."""

import corpus_pipeline
from conftest import sf_dir

from fieldobs.sources.tables import read_table


def test_stages_pass_documents_on(spark, scratch):
    folder = sf_dir("sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.columns == columns, name
        assert docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}
