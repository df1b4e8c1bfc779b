"""Binary term features over a fitted vocabulary.

The vocabulary (at most 2^18 terms, numbered by rank) becomes a Spark ML
CountVectorizerModel with binary output, so featurising a row is a hash
lookup per term inside the JVM task: no shuffle, no Python.  The model ships
the vocabulary to the executors; its size is checked before that happens.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest vocabulary, in bytes of term text, that is shipped to executors.
MAX_VOCABULARY_BYTES = 256 << 20


class VocabularyTooLarge(RuntimeError):
    pass


def vocabulary_terms(vocab: DataFrame, max_bytes: int = MAX_VOCABULARY_BYTES) -> list[str]:
    """The vocabulary's terms in term_index order, after checking that their
    total size fits in max_bytes.  Only this bounded list reaches the driver."""
    size = vocab.agg(F.coalesce(F.sum(F.octet_length("term")), F.lit(0)).alias("b"), F.count(F.lit(1)).alias("n")).first()
    if size["b"] > max_bytes:
        raise VocabularyTooLarge(f"vocabulary holds {size['b']} bytes of terms, above {max_bytes}")
    rows = vocab.select("term_index", "term").orderBy("term_index").collect()
    terms = [r["term"] for r in rows]
    if [r["term_index"] for r in rows] != list(range(len(terms))):
        raise ValueError("term_index must number the vocabulary 0..n-1")
    return terms


def binary_vectorizer(terms: list[str], input_col: str = "sanitized_text", output_col: str = "features") -> CountVectorizerModel:
    """A CountVectorizerModel that marks each vocabulary term present in a
    row with 1.0; terms outside the vocabulary are ignored."""
    if not terms:
        raise ValueError("the vocabulary is empty: too few rows share any term")
    return CountVectorizerModel.from_vocabulary(
        terms, inputCol=input_col, outputCol=output_col, minTF=1.0, binary=True
    )


def vector_indices(vector: str | Column) -> Column:
    """Active indices of an ML vector column as array<int>, ascending."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return F.unwrap_udt(v)["indices"]


def with_feature_indices(
    df: DataFrame, model: CountVectorizerModel, vector_out: str = "features", indices_out: str = "feature_indices"
) -> DataFrame:
    """Append the binary feature vector and its active indices."""
    model = model.copy().setOutputCol(vector_out)
    return model.transform(df).withColumn(indices_out, vector_indices(vector_out))
