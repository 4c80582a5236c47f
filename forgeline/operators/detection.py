"""The detection run: z-scores and isolation-forest scores on one frame.

Both detectors become columns of the same rows, so combining them needs no
self-join. The scored rows are checkpointed once: the forest scores are the
only Python work in the run, and the quantile search re-reads them. What a run learned
can be saved and applied to new units without fitting again.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgeline.operators.anomalies import (
    FEATURES,
    feature_moments,
    label_anomalies,
    standardized_columns,
    zscore_columns,
)
from forgeline.operators.forest import NODE_SCHEMA, IsolationForest, collect_forest, fit_isolation_forest, score_rows
from forgeline.operators.quantiles import exact_quantile
from forgeline.sources.scratch import materialize

SCALED = list(FEATURES.values())


@dataclass
class DetectionSettings:
    zscore_threshold: float = 3.0
    trees: int = 200
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = 42


@dataclass
class DetectionModel:
    """What a detection run learned from the units it was fitted on."""

    zscore_threshold: float
    moments: dict[str, tuple]
    forest: IsolationForest | None  # None if there were no units to learn from
    cut_off: float | None


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("zscore_threshold", T.DoubleType()),
        T.StructField("moments", T.ArrayType(T.StructType([
            T.StructField("feature", T.StringType()),
            T.StructField("mean", T.DoubleType()),
            T.StructField("deviation", T.DoubleType()),
            T.StructField("constant", T.BooleanType()),
        ]))),
        T.StructField("cut_off", T.DoubleType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("nodes", T.ArrayType(NODE_SCHEMA)),
    ]
)


def save_model(spark: SparkSession, model: DetectionModel, path: str) -> None:
    """Write ``model`` as a table of one row, in one file: it is stored whole or not at all.

    Fails if there is something at ``path``.
    """
    moments = [(feature, *values) for feature, values in model.moments.items()]
    nodes = model.forest.nodes() if model.forest else []
    size = model.forest.sample_size if model.forest else 0
    row = (float(model.zscore_threshold), moments, model.cut_off, size, nodes)
    spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> DetectionModel:
    """The model saved at ``path``; it gives exactly the scores that it gave before."""
    row = spark.read.schema(MODEL_SCHEMA).parquet(path).first()
    nodes = pd.DataFrame(row["nodes"], columns=NODE_SCHEMA.names)
    forest = IsolationForest.from_nodes(nodes, row["sample_size"]) if len(nodes) else None
    return DetectionModel(row["zscore_threshold"], {m[0]: tuple(m[1:]) for m in row["moments"]}, forest, row["cut_off"])


def _features(units: DataFrame, threshold: float, moments: dict[str, tuple]) -> DataFrame:
    return standardized_columns(zscore_columns(units, threshold, moments=moments), moments)


def _with_verdict(scored: DataFrame, cut_off: float | None) -> DataFrame:
    """Turn the isolation score ``__s`` into the distance from the cut-off, the flag and the label."""
    above = F.col("__s") - F.lit(cut_off).cast("double")
    flagged = scored.withColumn("iforest_score", above).withColumn("iforest_anomaly", F.coalesce(above > 0, F.lit(False)))
    return label_anomalies(flagged.drop("__s"))


def fit_and_score(view: DataFrame, settings: DetectionSettings = DetectionSettings()) -> tuple[DetectionModel, DataFrame]:
    """Fit a model on the rows of ``view``, and score the same rows with it."""
    moments = feature_moments(view)
    features = _features(view, settings.zscore_threshold, moments)
    nodes, sample_size = fit_isolation_forest(
        features, "production_id", SCALED, settings.trees, settings.sample_size, settings.seed
    )
    if sample_size == 0:
        model = DetectionModel(settings.zscore_threshold, moments, None, None)
        return model, screen_units(view, model)
    forest = collect_forest(nodes, sample_size)
    scored = materialize(score_rows(features, forest, SCALED, "__s"), "forest-scores")
    cut_off = exact_quantile(scored, "__s", 1.0 - settings.contamination)
    return DetectionModel(settings.zscore_threshold, moments, forest, cut_off), _with_verdict(scored, cut_off)


def screen_units(units: DataFrame, model: DetectionModel) -> DataFrame:
    """Judge ``units`` by a fitted model, adding the columns of ``score_units``.

    Each unit is judged alone, so its result doesn't depend on the other units. Without a forest,
    scores are null and only the z-score can flag.
    """
    features = _features(units, model.zscore_threshold, model.moments)
    if model.forest is None:
        return _with_verdict(features.withColumn("__s", F.lit(None).cast("double")), None)
    return _with_verdict(score_rows(features, model.forest, SCALED, "__s"), model.cut_off)


def score_units(view: DataFrame, settings: DetectionSettings = DetectionSettings()) -> DataFrame:
    """Every row of ``view`` with torque_zscore, zscore_anomaly, the scaled
    features, iforest_score (s - tau), iforest_anomaly and anomaly_type."""
    return fit_and_score(view, settings)[1]


def fitted_forest_nodes(view: DataFrame, settings: DetectionSettings = DetectionSettings()) -> DataFrame:
    """The node table of the forest fitted on the standardised features of ``view``."""
    features = standardized_columns(view)
    nodes, _ = fit_isolation_forest(features, "production_id", SCALED, settings.trees, settings.sample_size, settings.seed)
    return nodes
