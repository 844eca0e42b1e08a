"""K-means segmentation of users by visit frequency and behaviour."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.operators.sessions import DEFAULT_GAP, SessionGap
from stampcard.plans.engagement import count_events_per_slot

FEATURES = ["log_sessions", "log_session_size", "view_share", "issue_share"]


def aggregate_user_behaviour(
    log: DataFrame, gap: SessionGap = DEFAULT_GAP
) -> DataFrame:
    """Return each user's session and request counts, and their shares of view and issue requests."""
    return (
        count_events_per_slot(log, gap)
        .groupBy("user_id")
        .agg(
            F.count_if("opens_session").alias("sessions"),
            F.sum("requests").alias("requests"),
            (F.sum("views") / F.sum("requests")).alias("view_share"),
            (F.sum("issues") / F.sum("requests")).alias("issue_share"),
        )
    )


def _with_features(behaviour: DataFrame) -> DataFrame:
    # Log-transform the counts so that a few very active users do not dominate the clustering.
    return behaviour.selectExpr(
        "*",
        "ln(sessions) AS log_sessions",
        "ln(requests / sessions) AS log_session_size",
    )


def fit_segments(behaviour: DataFrame, num_segments: int) -> PipelineModel:
    """Fit a pipeline that standardizes the features and clusters them with k-means."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", maxIter=30, tol=0.01, seed=1),
    ]
    return Pipeline(stages=stages).fit(_with_features(behaviour))


def assign_segments(behaviour: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign each user the ``segment`` of the nearest cluster centre."""
    return model.transform(_with_features(behaviour)).select(
        *behaviour.columns, "segment"
    )
