"""Languages of texts that were held out, and of odd rows."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from commentlab.llm import language_id


def test_held_out_texts_and_odd_rows(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 0
    test = docs.where(held_out).select("doc_id", "text", F.col("lang").alias("language"), F.col("lang").alias("truth"))
    truth = {r.doc_id: r.truth for r in test.collect()}
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "123 456 !!"), (-4, "Всем привет, это русский текст о погоде."), (-4, "Всем привет, это русский текст о погоде.")], "doc_id long, text string")
    found = language_id.identify_languages(test.unionByName(odd, allowMissingColumns=True), docs.where(~held_out).select("text", F.col("lang").alias("language")))
    assert found.columns == ["doc_id", "text", "truth", "language", "posterior", "accepted"]
    rows = found.collect()
    assert len(rows) == len(truth) + 5
    right = [r.language == truth[r.doc_id] and r.accepted for r in rows if r.doc_id >= 0 and r.text]
    assert sum(right) >= 0.98 * len(right)
    assert not any(r.accepted for r in rows if r.doc_id < 0)


def test_host_and_declared_language_settle_short_texts(spark):
    """Texts made up for the test: "la" could be either language."""
    labelled = spark.createDataFrame([("la casa de la playa es blanca", "es"), ("la maison de la plage est blanche", "fr")] * 20, "text string, language string")
    rows = [(k, "la casa es blanca", "es-ES", "com", "a.com") for k in range(30)] + [(100 + k, "la maison est blanche", "fr", "com", "b.com") for k in range(30)]
    rows += [(200, "la", None, "com", "a.com"), (201, "la", None, "com", "b.com"), (202, "la", "fr", None, None), (203, "la", "es", None, None), (204, "la", "xx", None, None)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string, suffix string, host string")
    found = language_id.identify_languages(docs, labelled, declared=F.col("lang"), suffix=F.col("suffix"), host=F.col("host"))
    assert {r.id: r.language for r in found.where("id >= 200 AND id < 204").collect()} == {200: "es", 201: "fr", 202: "fr", 203: "es"}
    assert found.count() == len(rows)
    assert language_id.identify_languages(docs.limit(0), labelled.limit(0)).count() == 0


def test_rare_languages_have_models_and_copies_count_once(spark):
    """Texts made up for the test."""
    once = [(f"the house number {k} is white", "en") for k in range(400)] + [("la domo estas blanka", "eo"), ("talo on valkoinen", "fi")]
    languages, models = language_id.trigram_models(spark.createDataFrame(once, "text string, language string"), 20)
    assert languages == ["en", "eo", "fi", "und"]
    repeated = spark.createDataFrame(once + once[:300] + once[-2:] * 50, "text string, language string")
    assert (language_id.trigram_models(repeated, 20)[1] == models).all()


def test_scores_do_not_depend_on_how_many_bytes_are_looked_up_at_once(spark, monkeypatch):
    """Texts made up for the test."""
    texts = ["la casa de la playa", "", None, "x", "la maison de la plage est blanche " * 20, "", "casa"]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "id long, text string").coalesce(1)
    labelled = spark.createDataFrame([("la casa de la playa es blanca", "es"), ("la maison de la plage est blanche", "fr")], "text string, language string")
    models = language_id.trigram_models(labelled)[1]
    scores = lambda: [(r.row.id, r.scores) for r in language_id._with_text_scores(docs.select(F.struct("id", "text").alias("row")), "text", models).collect()]
    whole = scores()
    data, offsets = language_id.lowered(pa.array(texts))
    bins = language_id.trigrams(data)
    for (k, found), begin, end in zip(whole, offsets[:-1], offsets[1:], strict=True):
        assert np.allclose(found, models.astype(np.float32)[:, bins[begin:end]].sum(axis=1, dtype=np.float64) / 3), k
    monkeypatch.setattr(language_id, "SCORED_BYTES", 8)
    assert all(np.allclose(a, b) for (_, a), (_, b) in zip(whole, scores(), strict=True))
