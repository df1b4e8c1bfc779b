"""How much text the pipeline's stages send to a Python worker at a time."""

import pyarrow as pa

import corpus_pipeline


def test_texts_are_sent_in_small_batches(spark):
    before = spark.conf.get(corpus_pipeline.BATCH_BYTES)
    docs = spark.range(0, 24, 1, 1).selectExpr("id AS doc_id", "repeat('some words ', 90000) AS text", "'en' AS lang", "'web' AS source")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    try:
        corpus_pipeline.keep_known_languages(spark, docs.limit(1), "")
        found = [r["size"] for r in docs.mapInArrow(sizes, "size bigint").collect()]
    finally:
        spark.conf.set(corpus_pipeline.BATCH_BYTES, before)
    assert sum(found) > 23e6 and max(found) < 6e6
