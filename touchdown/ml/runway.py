"""The arrival-runway model: which runway a flight will use, from what is known on its way.

It is fitted on the flights of training days, stored per airport, and loaded
wherever a predicted runway is an input.  Labels count as equal when they
differ only in leading zeros, so the model learns and answers labels without.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.sources.versions import VersionedStore

PREDICTED = "predicted_arrival_runway"
ACTUAL = "arrival_runway_actual"
METERING = "arrival_runway_tbfm"
#: What the model looks at.  Aircraft type and the time on the way add nothing, and mislead it where flights are few.
INPUTS = (METERING, "arrival_meter_fix_tbfm")


def plain_label(runway: Column) -> Column:
    """A runway label without leading zeros: ``04`` and ``4`` are one runway."""
    return F.regexp_replace(runway, "^0+(?=.)", "")


def _model_rows(rows: DataFrame) -> DataFrame:
    """Missing inputs become ``UNKN``; no row is lost."""
    return rows.withColumn(METERING, plain_label(F.col(METERING))).fillna("UNKN", subset=list(INPUTS))


def fit_runway_model(train: DataFrame, regularization: float = 0.01) -> PipelineModel | None:
    """A multinomial regression on the one-hot inputs; None when no row has a label."""
    rows = _model_rows(train.where(F.col(ACTUAL).isNotNull())).withColumn("__actual", plain_label(F.col(ACTUAL)))
    if rows.isEmpty():
        return None
    label = StringIndexer(inputCol="__actual", outputCol="__label").fit(rows)
    indexed, vectors = [f"__{c}" for c in INPUTS], [f"__{c}_vector" for c in INPUTS]
    stages = [StringIndexer(inputCols=list(INPUTS), outputCols=indexed, handleInvalid="keep"),
              OneHotEncoder(inputCols=indexed, outputCols=vectors, handleInvalid="keep"),
              VectorAssembler(inputCols=vectors, outputCol="__features"),
              LogisticRegression(featuresCol="__features", labelCol="__label", predictionCol="__runway", family="multinomial",
                                 regParam=regularization)]
    fitted = Pipeline(stages=stages).fit(label.transform(rows))
    return PipelineModel([*fitted.stages, IndexToString(inputCol="__runway", outputCol=PREDICTED, labels=label.labels)])


def predict_runway(rows: DataFrame, model: PipelineModel | None, known: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the predicted runway, spelled as in ``known`` where it is one of these; null without a model."""
    if model is None:
        return rows.withColumn(PREDICTED, F.lit(None).cast("string"))
    # The inputs go through under names of their own, so that the rows' columns come back unchanged.
    whole = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != PREDICTED]).alias("__row"),
                        *INPUTS)
    found = model.transform(_model_rows(whole))
    spelled = [F.when(F.col(PREDICTED) == plain_label(F.lit(k)), F.lit(k)) for k in known]
    return found.select("__row.*", F.coalesce(*spelled, F.col(PREDICTED)).alias(PREDICTED))


def runway_accuracy(scored: DataFrame, by: str = "group") -> DataFrame:
    """How often the prediction and the metering runway name the runway used, and how often the two differ.

    A missing runway counts as wrong, and as differing from everything.
    """
    actual, metering, model = (plain_label(F.col(c)) for c in (ACTUAL, METERING, PREDICTED))
    rows = F.count(F.lit(1))
    return scored.groupBy(by).agg(
        rows.alias("num_rows"),
        (100.0 * F.count_if(metering == actual) / rows).alias("metering_percent"),
        (100.0 * F.count_if(model == actual) / rows).alias("model_percent"),
        (100.0 * (rows - F.count_if(model == metering)) / rows).alias("differ_percent"))


def store_runway_model(store: VersionedStore, airport: str, model: PipelineModel) -> None:
    """Make ``model`` the airport's current runway model."""
    folder = store.new_version(f"{airport}-arrival_runway")
    model.write().save(folder)
    store.commit(f"{airport}-arrival_runway", folder)


def load_runway_model(store: VersionedStore, airport: str) -> PipelineModel | None:
    """The airport's current runway model, or None."""
    folder = store.current(f"{airport}-arrival_runway")
    return PipelineModel.load(folder) if folder else None
