import corpus_pipeline
from tests.llm.odd_rows import SCHEMA, odd_documents


def test_stages_keep_the_columns_and_end_in_windows(spark, tmp_path):
    spark.createDataFrame(odd_documents(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1) for i in range(8, 30)]  # good ones only, so that no document is rejected
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        docs = spark.read.schema(out.schema).parquet(f"{tmp_path}/{number}")
    packed = docs.selectExpr("sum(length)").first()[0]
    assert packed > 0
    assert corpus_pipeline.run(spark, str(tmp_path)).selectExpr("sum(length)").first()[0] == packed
