import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").cache()
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
        docs = docs.cache()
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, small_dir)
    fill = packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0]
    assert fill <= 2048
    assert packed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").isEmpty()


def test_empty_table_passes_every_stage(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0
