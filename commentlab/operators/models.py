"""Stance classifiers: logistic regression on binary term features, saved as
a Spark ML pipeline that goes from raw comment text to a probability.

A saved model is a PipelineModel of three stages:

1. TermBagTransformer: raw body -> term bag (the cleaning rules of
   commentlab.functions.text, all built-in expressions),
2. CountVectorizerModel: term bag -> binary features over the vocabulary,
3. LogisticRegressionModel.

so loading it is enough to score new raw comments.
"""

from __future__ import annotations

import threading

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions import text as T
from commentlab.session import completed_at

MAX_ITER = 10
REG_PARAM = 1.0
THRESHOLD = 0.5


class TermBagTransformer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Appends the term bag of a raw text column; NULL text gives an empty bag."""

    @keyword_only
    def __init__(self, inputCol: str = "body", outputCol: str = "sanitized_text"):
        super().__init__()
        self._setDefault(inputCol="body", outputCol="sanitized_text")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.getOutputCol()
        bag = T.with_term_bag(dataset, self.getInputCol(), out)
        return bag.withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))


def logistic(label: str, reg_param: float = REG_PARAM, max_iter: int = MAX_ITER, tol: float = 1e-6) -> LogisticRegression:
    """Binary logistic regression with an L2 penalty, an intercept and
    standardised features."""
    return LogisticRegression(
        featuresCol="features",
        labelCol=label,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        threshold=THRESHOLD,
        tol=tol,
        family="binomial",
    )


def score_features(model: LogisticRegressionModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Append the model's probability of class 1 for a `features` column."""
    m = model.copy()
    m.setProbabilityCol("__prob").setRawPredictionCol("__raw").setPredictionCol("__pred")
    return m.transform(df).withColumn(out, vector_to_array(F.col("__prob"))[1]).drop("__prob", "__raw", "__pred")


def stance_pipeline(vectorizer: CountVectorizerModel, classifier: LogisticRegressionModel, text_col: str = "body") -> PipelineModel:
    bag = vectorizer.getInputCol()
    return PipelineModel(stages=[TermBagTransformer(inputCol=text_col, outputCol=bag), vectorizer, classifier])


def save_pipeline(model: PipelineModel, path: str) -> None:
    """Write the model, replacing whatever the path held.  `load_pipeline` then
    gives this session the model itself, without reading it back."""
    model.write().overwrite().save(path)
    stamp = completed_at(SparkSession.active(), f"{path}/metadata")
    if stamp is not None:
        with _LOADED_GUARD:
            _LOADED[path] = (stamp, model)


_LOADED: dict[str, tuple[int, PipelineModel]] = {}
_LOADED_GUARD = threading.Lock()


def load_pipeline(path: str) -> PipelineModel:
    """Load a saved pipeline.  A pipeline already loaded from the same folder
    is reused while the folder's metadata marker is unchanged; a model saved
    over it is loaded afresh."""
    stamp = completed_at(SparkSession.active(), f"{path}/metadata")
    with _LOADED_GUARD:
        hit = _LOADED.get(path)
    if hit is not None and stamp is not None and hit[0] == stamp:
        return hit[1]
    model = PipelineModel.load(path)
    if stamp is not None:
        with _LOADED_GUARD:
            _LOADED[path] = (stamp, model)
    return model


def pipeline_parts(model: PipelineModel) -> tuple[CountVectorizerModel, LogisticRegressionModel]:
    vectorizer = next(s for s in model.stages if isinstance(s, CountVectorizerModel))
    classifier = next(s for s in model.stages if isinstance(s, LogisticRegressionModel))
    return vectorizer, classifier


def score_text(model: PipelineModel, df: DataFrame, prefix: str) -> DataFrame:
    """Apply a saved pipeline to raw text, appending <prefix>_probability and
    <prefix>_pred (1 when the probability exceeds the threshold)."""
    vectorizer, classifier = pipeline_parts(model)
    bag, feats = f"__{prefix}_bag", f"__{prefix}_features"
    stages = [
        TermBagTransformer(inputCol=model.stages[0].getInputCol(), outputCol=bag),
        vectorizer.copy().setInputCol(bag).setOutputCol(feats),
        classifier.copy()
        .setFeaturesCol(feats)
        .setProbabilityCol(f"__{prefix}_prob")
        .setRawPredictionCol(f"__{prefix}_raw")
        .setPredictionCol(f"__{prefix}_p"),
    ]
    out = PipelineModel(stages=stages).transform(df)
    prob = vector_to_array(F.col(f"__{prefix}_prob"))[1]
    threshold = classifier.getThreshold()
    out = out.withColumn(f"{prefix}_probability", prob)
    out = out.withColumn(f"{prefix}_pred", (F.col(f"{prefix}_probability") > threshold).cast("int"))
    return out.drop(bag, feats, f"__{prefix}_prob", f"__{prefix}_raw", f"__{prefix}_p")


def score_text_many(named: dict[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Apply several saved pipelines to the same raw text, appending
    <name>_probability and <name>_pred for each.  The term bag is built once,
    and pipelines that share a vocabulary share one feature vector."""
    first = next(iter(named.values()))
    text_col = first.stages[0].getInputCol()
    bag = "__bag"
    out = TermBagTransformer(inputCol=text_col, outputCol=bag).transform(df)
    vectors: dict[tuple[str, ...], str] = {}
    drop = [bag]
    for name, model in named.items():
        vectorizer, classifier = pipeline_parts(model)
        key = tuple(vectorizer.vocabulary)
        if key not in vectors:
            vectors[key] = f"__features_{len(vectors)}"
            out = vectorizer.copy().setInputCol(bag).setOutputCol(vectors[key]).transform(out)
            drop.append(vectors[key])
        m = classifier.copy()
        m.setFeaturesCol(vectors[key]).setProbabilityCol(f"__{name}_prob").setRawPredictionCol(f"__{name}_raw").setPredictionCol(f"__{name}_p")
        out = m.transform(out)
        out = out.withColumn(f"{name}_probability", vector_to_array(F.col(f"__{name}_prob"))[1])
        out = out.withColumn(f"{name}_pred", (F.col(f"{name}_probability") > classifier.getThreshold()).cast("int"))
        drop += [f"__{name}_prob", f"__{name}_raw", f"__{name}_p"]
    return out.drop(*drop)
