"""Price model training and streaming inference on incoming listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from priceloupe.learning.price_model import PriceModel, build_price_features
from priceloupe.operators.cleaning import with_price
from priceloupe.operators.lookup import Lookup, left_join_all
from priceloupe.schema import LISTING_COLUMNS, PRICE
from priceloupe.storage import WorkFolder, materialize
from priceloupe.streaming.runner import StreamSettings, start_query
from priceloupe.streaming.sinks import parquet_sink, read_batches

_APPRAISAL_SCHEMA = f"""chunk_id long, line_no int, id long, is_new boolean, {PRICE} double,
    predicted_price double, baseline_price double"""


def train_appraiser(catalog: DataFrame, model_path: str) -> None:
    """Train a model on all positive prices in a raw catalog and save the inference artifacts.

    Besides the model, these are the catalog's IDs, used to identify new listings, and the mean log
    price per brand, used as an evaluation baseline.
    """
    with WorkFolder(catalog.sparkSession, "appraiser") as work_dir:
        features = materialize(build_price_features(catalog), work_dir)
        PriceModel.fit(features, work_dir).save(model_path)
        features.select("id", F.lit(True).alias("is_known")).write.parquet(
            f"{model_path}/ids"
        )
        brand_means = features.groupBy("brand").agg(
            F.avg("log_price").alias("brand_mean")
        )
        brand_means.write.parquet(f"{model_path}/brand_means")
        features.agg(F.avg("log_price").alias("mean")).write.parquet(
            f"{model_path}/overall_mean"
        )


class Appraisals:
    """Predicts a price for every feed row, using only the saved model artifacts.

    Each micro-batch writes its appraisals to a separate Parquet folder.
    """

    columns = ("chunk_id", "line_no", *LISTING_COLUMNS)

    def __init__(self, spark: SparkSession, path: str, model_path: str):
        self._spark = spark
        self._path = path
        self._model_path = model_path
        self._schema = StructType.fromDDL(_APPRAISAL_SCHEMA)

    def follow(self, feed: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that emits each appraisal once, in the micro-batch containing its row."""
        model = PriceModel.load(self._spark, self._model_path)
        lookups = Lookup(self._saved("ids"), ["id"]), Lookup(
            self._saved("brand_means"), ["brand"]
        )
        overall_mean = F.lit(self._saved("overall_mean").first().mean or 0.0)
        evaluation_columns = {
            "is_new": F.col("id").isNotNull() & F.col("is_known").isNull(),
            "baseline_price": F.exp(F.coalesce("brand_mean", overall_mean)),
        }
        sink = parquet_sink(self._path)

        def score_batch(batch: DataFrame, label: str) -> None:
            with WorkFolder(self._spark, "appraisals") as work_dir:
                enriched_df = left_join_all(
                    batch, [lookup.narrowed_to(batch, work_dir) for lookup in lookups]
                )
                df = materialize(enriched_df.withColumns(evaluation_columns), work_dir)
                sink(
                    model.narrowed_to(df, work_dir)
                    .predict(df)
                    .select(self._schema.names),
                    label,
                )

        features = build_price_features(
            with_price(feed), keep=["chunk_id", "line_no", PRICE]
        )
        return start_query(features, "appraisals", "append", score_batch, settings)

    def read(self) -> DataFrame:
        """Return all appraisals written so far."""
        return read_batches(self._spark, self._path, self._schema)

    def errors(self) -> DataFrame:
        """Return one row of model and baseline mean absolute log errors on new, priced listings."""
        evaluation_df = self.read().filter(F.col("is_new") & (F.col(PRICE) > 0))
        return evaluation_df.agg(
            F.count("*").alias("new_count"),
            F.avg(F.abs(F.log("predicted_price") - F.log(PRICE))).alias("model_error"),
            F.avg(F.abs(F.log("baseline_price") - F.log(PRICE))).alias(
                "baseline_error"
            ),
        )

    def _saved(self, table: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._model_path}/{table}")
