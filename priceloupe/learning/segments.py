"""Cross-brand market segmentation using k-means on price, size, age, movement and materials."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloupe.functions.attributes import production_year, size_mm
from priceloupe.functions.text import null_if_missing
from priceloupe.operators.cleaning import with_price
from priceloupe.operators.quantiles import QUARTILES, exact_quantiles, price_histogram
from priceloupe.schema import PRICE
from priceloupe.storage import materialize

logger = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = ("mvmt", "casem", "bracem")

# Numeric feature expressions, keyed by scaled column name. Price must come first.
_NUMERIC_FEATURES = {
    "price_score": f"ln({PRICE})",
    "size_score": "size_mm",
    "year_score": "production_year",
}
_MEDIAN_COLUMNS = {
    "median_price": PRICE,
    "median_size_mm": "size_mm",
    "median_year": "production_year",
}

# Sizes outside this range are data entry errors and are treated as missing.
_VALID_SIZE_RANGE_MM = (15, 70)

# Clip scaled features to this many robust standard deviations from the median.
_MAX_SCORE = 3
_IQR_PER_STDDEV = 1.349

_LISTINGS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


def build_segment_features(listings: DataFrame) -> DataFrame:
    """Return each raw listing's ``id``, ``brand`` and clustering features."""
    price, size = F.col(PRICE), F.col("size_mm")
    return (
        with_price(listings)
        .withColumn("size_mm", size_mm(F.col("size")))
        .select(
            "id",
            null_if_missing(F.col("brand")).alias("brand"),
            F.when(price > 0, price).alias(PRICE),
            F.when(size.between(*_VALID_SIZE_RANGE_MM), size).alias("size_mm"),
            production_year(F.col("yop")).alias("production_year"),
            *(null_if_missing(F.col(name)).alias(name) for name in CATEGORICAL_COLUMNS),
        )
    )


def fit_segments(
    features_df: DataFrame, segments: int = 8, max_iterations: int = 20, seed: int = 42
) -> PipelineModel:
    """Fit a pipeline that adds a ``segment`` column, numbered by ascending centroid price.

    Numeric features are scaled by their exact quartiles, which are robust to data entry errors,
    and missing values are imputed with the median. Categories are one-hot encoded in a sparse
    vector; a missing category is equidistant from all values. Brand is not used as a feature.

    The input must not be empty. The result is deterministic for a given dataset and seed: initial
    centroids are sampled per partition, so the rows are repartitioned and sorted by id.
    """
    num_partitions = max(
        features_df.count() // _LISTINGS_PER_PARTITION, _MIN_PARTITIONS
    )
    sorted_df = features_df.repartition(num_partitions, "id").sortWithinPartitions("id")
    stages = [
        _fit_scaler(features_df),
        CountVectorizer(inputCol="terms", outputCol="categories", vocabSize=2**31 - 1),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
        ),
        # The default solver fails when there are fewer points than clusters.
        KMeans(k=segments, maxIter=max_iterations, tol=1e-2, seed=seed, solver="row"),
    ]
    model = Pipeline(stages=stages).fit(sorted_df)
    num_clusters = len(model.stages[-1].clusterCenters())
    if num_clusters > 1 and logger.isEnabledFor(logging.INFO):
        silhouette = ClusteringEvaluator().evaluate(model.transform(features_df))
        logger.info("%d segments with silhouette %.3f", num_clusters, silhouette)
    return PipelineModel(
        [*model.stages, _build_segment_indexer(model.stages[-1], features_df.columns)]
    )


def segment_market(
    listings: DataFrame, segments: int = 8, seed: int = 42, save_to: str | None = None
) -> DataFrame:
    """Cluster the listings and return one row per listing with its ``segment`` and features.

    The model is saved only if ``save_to`` is given, which must be a new directory.
    """
    features_df = materialize(build_segment_features(listings))
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(None).cast("int"))
    model = fit_segments(features_df, segments, seed=seed)
    if save_to:
        model.save(save_to)
    return model.transform(features_df)


def assign_segments(listings: DataFrame, model_path: str) -> DataFrame:
    """Assign listings to segments using a model saved by :func:`segment_market`."""
    return PipelineModel.load(model_path).transform(build_segment_features(listings))


def profile_segments(segmented_df: DataFrame) -> DataFrame:
    """Return listing and brand counts, exact medians and categorical modes for each segment."""
    segmented_df = materialize(segmented_df)
    counts_df = segmented_df.groupBy("segment").agg(F.count("*").alias("listing_count"))
    medians = _compute_quartiles(segmented_df, _MEDIAN_COLUMNS, "segment").groupBy(
        "segment"
    )
    medians = medians.pivot("number", list(_MEDIAN_COLUMNS)).agg(F.max("median_price"))
    long_df = segmented_df.unpivot(
        "segment", ["brand", *CATEGORICAL_COLUMNS], "category", "value"
    ).dropna()

    def build_mode_expr(category: str) -> Column:
        candidate = F.when(F.col("category") == category, F.struct("count", "value"))
        return F.max(candidate)["value"].alias(f"top_{category}")

    category_stats_df = (
        long_df.groupBy("segment", "category", "value")
        .count()
        .groupBy("segment")
        .agg(
            F.count_if(F.col("category") == "brand").alias("brand_count"),
            *map(build_mode_expr, ["brand", *CATEGORICAL_COLUMNS]),
        )
    )
    profiles_df = counts_df.join(medians, "segment", "left").join(
        category_stats_df, "segment", "left"
    )
    year = F.col("median_year").cast("int")
    return profiles_df.withColumn("median_year", year).fillna({"brand_count": 0})


def _compute_quartiles(
    features_df: DataFrame, feature_exprs: dict[str, str], *keys: str
) -> DataFrame:
    """Compute each feature's exact quartiles per key, with the feature name in ``number``."""
    wide_df = features_df.selectExpr(
        *keys, *(f"double({expr}) AS {name}" for name, expr in feature_exprs.items())
    )
    long_df = wide_df.unpivot(list(keys), list(feature_exprs), "number", PRICE).dropna(
        subset=PRICE
    )
    return exact_quantiles(
        price_histogram(long_df, [*keys, "number"]), [*keys, "number"], QUARTILES
    )


def _fit_scaler(features_df: DataFrame) -> SQLTransformer:
    """Fit a transformer that adds clipped robust z-scores and the categories as ``terms``."""
    quartiles = {
        row.number: row
        for row in _compute_quartiles(features_df, _NUMERIC_FEATURES).collect()
    }
    score_exprs = []
    for name, expr in _NUMERIC_FEATURES.items():
        lower, median, upper = (
            quartiles[name][q] if name in quartiles else 0 for q in QUARTILES
        )
        scale = (upper - lower) / _IQR_PER_STDDEV or 1
        z_score = f"coalesce(({expr} - {median}D) / {scale}D, 0)"
        score_exprs.append(
            f"greatest(-{_MAX_SCORE}, least({z_score}, {_MAX_SCORE})) AS {name}"
        )
    terms = ", ".join(f"'{name}=' || {name}" for name in CATEGORICAL_COLUMNS)
    derived_columns = ", ".join(
        [*score_exprs, f"array_compact(array({terms})) AS terms"]
    )
    return SQLTransformer(statement=f"SELECT *, {derived_columns} FROM __THIS__")


def _build_segment_indexer(
    kmeans_model: KMeansModel, columns: list[str]
) -> SQLTransformer:
    """Build a transformer that maps clusters to a 1-based ``segment``, ordered by centroid price."""
    centroids = kmeans_model.clusterCenters()
    clusters_by_price = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][0]
    )
    segment_expr = f"int(array_position(array({', '.join(map(str, clusters_by_price))}), prediction))"
    passthrough_columns = ", ".join(columns)
    return SQLTransformer(
        statement=f"SELECT {passthrough_columns}, {segment_expr} AS segment FROM __THIS__"
    )
