"""Retrain the rating model on new ratings and publish new versions to readers."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.concurrency import run_concurrently, started
from stampcard.functions.times import utc_literal
from stampcard.operators.duplicates import find_new_rows
from stampcard.recommend.ratings import RatingModel, get_latest_ratings
from stampcard.sources.releases import Releases
from stampcard.sources.schemas import RATING
from stampcard.sources.scratch import materialize
from stampcard.sources.versioned import VersionedTable
from stampcard.sources.warehouse import Warehouse, create_literal_df

REGISTRY_SCHEMA = (
    "version int, cutoff date, train_rows bigint, users bigint, rewards bigint, test_rows bigint, "
    "baseline_rmse double, model_rmse double, model_folder string"
)


def _filter_before_cutoff(ratings: DataFrame, cutoff: date) -> DataFrame:
    return ratings.filter(F.col("rated_at") < utc_literal(cutoff))


def _evaluate_rmse(
    model: RatingModel, test_df: DataFrame
) -> tuple[int, float | None, float | None]:
    """Return the test row count, the RMSE of the mean-rating baseline, and the model's RMSE."""
    errors = (
        F.col("rating") - pred for pred in (F.lit(model.mean), F.col("predicted"))
    )
    metrics = model.predict(test_df).agg(
        F.count("*"), *[F.sqrt(F.avg(e * e)) for e in errors]
    )
    return tuple(metrics.first())


class ModelRegistry:
    """Stores training data, model versions, and a registry table tracking the current version.

    A version becomes visible only once it is registered, which is the last step of retraining. A
    run that fails earlier leaves the previous model in use.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.training_data = VersionedTable(spark, f"{root}/ratings", RATING.ddl)
        self._register = VersionedTable(spark, f"{root}/register", REGISTRY_SCHEMA)

    def retrain(
        self, ratings: DataFrame, cutoffs: Collection[date], test_df: DataFrame
    ) -> None:
        """For each cutoff, train on earlier ratings, evaluate on ``test_df``, and publish.

        Cutoffs at or before that of the current version are skipped. The remaining models are
        trained concurrently and published in cutoff order, each as soon as it is ready.
        """
        pending = [
            day
            for day in sorted(set(cutoffs))
            if not self._register.has_batch(day.toordinal())
        ]
        if not pending:
            return
        new_ratings = find_new_rows(
            _filter_before_cutoff(ratings, pending[-1]), self.training_data.read()
        )
        self.training_data.append(new_ratings)
        with started(
            self.spark, [partial(self._train, day, test_df) for day in pending]
        ) as futures:
            for cutoff, future in zip(pending, futures, strict=True):
                entry = (self._register.version + 1, cutoff, *future.result())
                entry_df = create_literal_df(self.spark, [entry], REGISTRY_SCHEMA)
                self._register.append(entry_df, batch_id=cutoff.toordinal())

    def versions(self) -> DataFrame:
        """Return all registered versions, flagging the current one with ``is_current``."""
        is_current = F.col("version") == self._register.version
        return (
            self._register.read()
            .drop("model_folder")
            .withColumn("is_current", is_current)
        )

    def current_model(self) -> RatingModel:
        entry = (
            self._register.read()
            .filter(F.col("version") == self._register.version)
            .first()
        )
        if entry is None:
            raise FileNotFoundError(f"no model has been published under {self.root}")
        return RatingModel.load(self._store(entry.model_folder))

    def _store(self, model_folder: str) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/models/{model_folder}")

    def _train(self, cutoff: date, test_df: DataFrame) -> tuple:
        """Train a model in a new folder and return its registry fields from ``train_rows`` on."""
        train_df = materialize(
            get_latest_ratings(_filter_before_cutoff(self.training_data.read(), cutoff))
        )
        folder = Releases.new_data_folder()
        model = RatingModel.train(train_df, self._store(folder))
        metric_jobs = {
            "train_rows": train_df.count,
            "users": model.users.count,
            "rewards": model.rewards.count,
            "errors": lambda: _evaluate_rmse(model, test_df),
        }
        train_rows, num_users, num_rewards, (test_rows, *rmses) = run_concurrently(
            self.spark, metric_jobs
        ).values()
        return (
            train_rows,
            num_users,
            num_rewards,
            test_rows,
            *(rmses if train_rows else (None, None)),
            folder,
        )
