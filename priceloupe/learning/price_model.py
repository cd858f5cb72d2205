"""Price regression on a listing's product hierarchy and categorical features.

Log price is modelled as a hierarchical mean plus additive feature effects. Each reference is shrunk
towards its model, each model towards its brand and each brand towards the global mean, with more
shrinkage for smaller groups. Effects of features such as material, condition and age are estimated
by backfitting: each in turn is set to the regularized mean of its partial residuals. Means and
effects are both grouped sums stored in tables, so they scale to any cardinality.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloupe.functions.attributes import production_year
from priceloupe.functions.numbers import clamp
from priceloupe.functions.prices import parse_price
from priceloupe.functions.text import null_if_missing
from priceloupe.learning.holdout import assign_split, is_held_out
from priceloupe.operators.lookup import Lookup, left_join_all
from priceloupe.storage import WorkFolder, materialize, materialize_compactly

# Ordered from coarsest to finest.
_HIERARCHY_LEVELS = ("maker", "line", "reference")
_CATEGORICAL_FEATURES = (
    "movement",
    "case_material",
    "bracelet",
    "state",
    "wearer",
    "era",
)
_YEARS_PER_ERA = 10

# Weight of the parent level's estimate, as a pseudocount of listings.
_LEVEL_PRIOR_WEIGHT = 1.0

# Clip log price residuals from the group mean to limit the impact of data entry errors.
_MAX_RESIDUAL = 1.5

# Pseudocount of listings that shrinks each feature effect towards zero.
_EFFECT_PRIOR_WEIGHT = 0.25
_BACKFITTING_SWEEPS = 2

# Bound on the log price that keeps exp() within the range of a double.
_MAX_LOG_PRICE = 700.0


def build_price_features(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each raw listing's ``id``, ``brand``, features and nullable ``log_price``.

    Hierarchy keys are hashed names, or null if the name is missing. Null categorical features
    become empty strings. The columns in ``keep`` are passed through.
    """
    brand = F.lower(F.trim(null_if_missing(F.col("brand"))))
    level_names = {
        "maker": brand,
        "line": null_if_missing(F.col("model")),
        "reference": null_if_missing(F.col("ref")),
    }
    level_keys = [
        F.when(name.isNotNull(), F.xxhash64(brand, F.lit(level), name)).alias(level)
        for level, name in level_names.items()
    ]
    feature_exprs = {
        "movement": F.col("mvmt"),
        "case_material": F.col("casem"),
        "bracelet": F.col("bracem"),
        "state": F.coalesce(null_if_missing(F.col("cond")), F.col("condition")),
        "wearer": F.col("sex"),
        "era": F.floor(production_year(F.col("yop")) / _YEARS_PER_ERA).cast("string"),
    }
    feature_columns = [
        F.coalesce(expr, F.lit("")).alias(feature)
        for feature, expr in feature_exprs.items()
    ]
    log_price = F.log(parse_price(F.col("price"))).alias("log_price")
    return listings.select(
        "id", "brand", *keep, *level_keys, *feature_columns, log_price
    )


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model. Training and inference use the output of :func:`build_price_features`.

    Attributes:
        market_level: Global mean log price after subtracting feature effects.
        levels: Sums and counts of those adjusted log prices per brand, model and reference.
        effects: One lookup per feature, mapping each value to its additive effect on log price.
    """

    market_level: float
    levels: Sequence[Lookup]
    effects: Sequence[Lookup]

    @classmethod
    def fit(
        cls, features_df: DataFrame, work_dir: WorkFolder | None = None
    ) -> PriceModel:
        """Fit in three passes over the priced rows, storing the model tables in ``work_dir``."""
        with WorkFolder(features_df.sparkSession, "training") as temp_dir:
            train_df = _with_residual(features_df.dropna(subset="log_price"), temp_dir)
            effects = _fit_effects(train_df, temp_dir, work_dir)
            adjusted_log_price = (
                F.col("peer_mean") + F.col("residual") - _sum_effects(effects)
            )
            agg_exprs = F.sum(adjusted_log_price).alias("total"), F.count("*").alias(
                "listings"
            )
            totals_df = (
                left_join_all(train_df, effects)
                .groupBy(*_HIERARCHY_LEVELS)
                .agg(*agg_exprs)
            )
            totals_df = materialize(totals_df, temp_dir)
            total, count = totals_df.agg(F.sum("total"), F.sum("listings")).first()
            levels = [
                Lookup(_aggregate_level(totals_df, level), [level], work_dir)
                for level in _HIERARCHY_LEVELS
            ]
        return cls(total / count if count else 0.0, levels, effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        """Load a model written by :meth:`save`."""
        levels, effects = (
            [Lookup(spark.read.parquet(f"{path}/{name}"), [name]) for name in names]
            for names in (_HIERARCHY_LEVELS, _CATEGORICAL_FEATURES)
        )
        return cls(spark.read.parquet(f"{path}/market").first().level, levels, effects)

    def save(self, path: str) -> None:
        """Write the model to a new directory, with one Parquet table per level and feature."""
        for lookup in (*self.levels, *self.effects):
            lookup.table.write.parquet(f"{path}/{lookup.keys[0]}")
        single_row_df = self.levels[0].table.sparkSession.range(1, numPartitions=1)
        single_row_df.select(F.lit(self.market_level).alias("level")).write.parquet(
            f"{path}/market"
        )

    def narrowed_to(self, features_df: DataFrame, work_dir: WorkFolder) -> PriceModel:
        """Prune the model to the keys in ``features_df`` to avoid shuffling it for small batches."""
        levels, effects = (
            [lookup.narrowed_to(features_df, work_dir) for lookup in lookups]
            for lookups in (self.levels, self.effects)
        )
        return PriceModel(self.market_level, levels, effects)

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add a positive ``predicted_price`` and drop the hierarchy and feature columns."""
        estimate = F.lit(self.market_level)
        for level in _HIERARCHY_LEVELS:
            total = F.col(f"{level}_total") + _LEVEL_PRIOR_WEIGHT * estimate
            estimate = F.coalesce(
                total / (F.col(f"{level}_listings") + _LEVEL_PRIOR_WEIGHT), estimate
            )
        price = F.exp(clamp(estimate + _sum_effects(self.effects), _MAX_LOG_PRICE))
        lookups = [*self.levels, *self.effects]
        lookup_columns = [name for lookup in lookups for name in lookup.table.columns]
        return (
            left_join_all(features_df, lookups)
            .withColumn("predicted_price", price)
            .drop(*lookup_columns)
        )


def estimate_prices(listings: DataFrame, save_to: str | None = None) -> DataFrame:
    """Fit on the ``train`` split and return a ``predicted_price`` for every listing.

    ``role`` is ``train``, ``test`` or ``unpriced``. ``brand`` and ``log_price`` are passed through
    for :func:`evaluate_prices`. The model is saved only if a ``save_to`` directory is given.
    """
    with WorkFolder(listings.sparkSession, "price-model") as work_dir:
        features_df = materialize(build_price_features(listings), work_dir)
        model = PriceModel.fit(features_df.filter(~is_held_out()), work_dir)
        if save_to:
            model.save(save_to)
        predictions_df = materialize(model.predict(features_df))
    return predictions_df.withColumn(
        "role", assign_split(F.col("log_price"), "unpriced")
    )


def evaluate_prices(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the test set's mean absolute log error for the model and a baseline.

    The baseline is the brand's geometric mean training price, or the global one for unseen brands.
    """
    train_df, test_df = (
        predictions_df.filter(F.col("role") == split) for split in ("train", "test")
    )
    brand_means_df = train_df.groupBy("brand").agg(
        F.avg("log_price").alias("brand_mean")
    )
    baseline = F.coalesce("brand_mean", train_df.select(F.avg("log_price")).scalar())
    log_price = F.col("log_price")
    return (
        Lookup(brand_means_df, ["brand"])
        .join(test_df, "left")
        .agg(
            F.count("*").alias("test_count"),
            F.avg(F.abs(F.log("predicted_price") - log_price)).alias("model_error"),
            F.avg(F.abs(baseline - log_price)).alias("baseline_error"),
        )
    )


def _with_residual(train_df: DataFrame, work_dir: WorkFolder) -> DataFrame:
    """Add the mean log price of the listing's model or brand, and the clipped residual."""
    keyed_df = train_df.withColumn("peers", F.coalesce("line", "maker", F.lit(0)))
    means_df = keyed_df.groupBy("peers").agg(F.avg("log_price").alias("peer_mean"))
    residual = clamp(F.col("log_price") - F.col("peer_mean"), _MAX_RESIDUAL)
    return (
        Lookup(means_df, ["peers"], work_dir)
        .join(keyed_df)
        .withColumn("residual", residual)
    )


def _fit_effects(
    train_df: DataFrame, temp_dir: WorkFolder, work_dir: WorkFolder | None
) -> list[Lookup]:
    """Backfit feature effects on the residuals, using one weighted row per feature combination."""
    agg_exprs = F.sum("residual").alias("total"), F.count("*").alias("listings")
    combinations_df = materialize_compactly(
        train_df.groupBy(*_CATEGORICAL_FEATURES).agg(*agg_exprs), temp_dir
    )
    effects: dict[str, Lookup] = {}
    for output_dir in [temp_dir] * (_BACKFITTING_SWEEPS - 1) + [work_dir]:
        for feature in _CATEGORICAL_FEATURES:
            effects.pop(feature, None)
            residual_sum = F.sum(
                F.col("total") - F.col("listings") * _sum_effects(effects.values())
            )
            effect = residual_sum / (F.sum("listings") + _EFFECT_PRIOR_WEIGHT)
            effect_df = (
                left_join_all(combinations_df, effects.values())
                .groupBy(feature)
                .agg(effect)
            )
            effects[feature] = Lookup(
                effect_df.toDF(feature, f"{feature}_effect"), [feature], output_dir
            )
    return list(effects.values())


def _aggregate_level(totals_df: DataFrame, level: str) -> DataFrame:
    agg_exprs = (F.sum(name).alias(f"{level}_{name}") for name in ("total", "listings"))
    return totals_df.groupBy(level).agg(*agg_exprs).dropna()


def _sum_effects(effects: Iterable[Lookup]) -> Column:
    """Sum the joined feature effect columns, treating unseen values as zero."""
    return sum(
        (F.zeroifnull(lookup.table.columns[-1]) for lookup in effects), F.lit(0.0)
    )
