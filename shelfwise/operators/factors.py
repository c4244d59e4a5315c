"""Matrix factorization model: the dot product of user and product factors predicts a rating.

``views`` are rows of ``activity.interactions``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType

from shelfwise.functions.vectors import dot
from shelfwise.operators.tiles import predict_views
from shelfwise.schemas import build_struct

PAIR_KEYS = ("user_id", "product_id")
FACTOR_SCHEMA = build_struct(id=IntegerType(), features=ArrayType(FloatType()))


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Explicit mode rates each view 1; implicit uses counts as confidence."""

    rank: int = 10
    iterations: int = 10
    regularization: float = 0.1
    implicit: bool = False
    alpha: float = 1.0


EXPLICIT_SETTINGS = AlsSettings()
IMPLICIT_SETTINGS = AlsSettings(implicit=True)


@dataclass(frozen=True)
class FactorModel:
    """Non-negative user and product factors (``FACTOR_SCHEMA``) learned from views."""

    users: DataFrame
    products: DataFrame
    settings: AlsSettings

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, dropping pairs with an unknown user or product."""
        prediction = dot("user_factor", "product_factor", self.settings.rank)
        with_factors = join_factors(pairs, self.users, self.products)
        return with_factors.select(*pairs.columns, prediction.alias("prediction"))

    def error(self, counts: DataFrame) -> DataFrame:
        """Return one row of ``scored`` views and their ``rmse`` for ``count_views_per_pair`` output."""
        return predict_views(counts, self.users, self.products, self.settings.rank).agg(
            F.zeroifnull(F.sum("views")).alias("scored"),
            rmse(F.col("prediction")).alias("rmse"),
        )


def join_factors(pairs: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``user_factor`` and ``product_factor``, dropping pairs with an unknown user or product."""
    with_users = pairs.join(users.toDF("user_id", "user_factor"), "user_id")
    return with_users.join(products.toDF("product_id", "product_factor"), "product_id")


def rmse(prediction: Column) -> Column:
    """Aggregate ``count_views_per_pair`` rows into a view-weighted RMSE against a rating of 1."""
    return root_mean_square(F.col("views") * F.pow(1 - prediction, 2), F.col("views"))


def root_mean_square(sum_of_squares: Column, view_count: Column) -> Column:
    """Aggregate per-row sums of squares and their view counts into a root mean square."""
    # Decimal addition is order-independent, which keeps the score deterministic.
    total = F.sum(sum_of_squares.cast("decimal(38,18)")).cast("double")
    return F.sqrt(F.try_divide(total, F.sum(view_count)))


def count_views_per_pair(views: DataFrame) -> DataFrame:
    """Count ``views`` per user and product."""
    return views.groupBy(*PAIR_KEYS).agg(F.count("*").alias("views"))


def explode_factors(model: FactorModel, views: DataFrame) -> DataFrame:
    """Return one row per ``side`` (user or product), id and factor, with the id's view count."""

    def with_view_counts(side: str, factors: DataFrame) -> DataFrame:
        counts = views.groupBy(F.col(f"{side}_id").alias("id")).agg(
            F.count("*").alias("views")
        )
        return factors.join(counts, "id").withColumn("side", F.lit(side))

    all_factors = with_view_counts("user", model.users).unionByName(
        with_view_counts("product", model.products)
    )
    weights = all_factors.select(
        "*", F.posexplode("features").alias("position", "weight")
    )
    return weights.select(
        "side",
        "id",
        (F.col("position") + 1).alias("factor_no"),
        F.col("weight").cast("double"),
        "views",
    )
