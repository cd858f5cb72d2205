"""Subcommands for model training and batch inference on listing tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from priceloupe.cli.commands import Commands, add_output_option, print_or_save
from priceloupe.learning.brand_model import BrandModel, evaluate_brands, predict_brands
from priceloupe.learning.price_model import (
    PriceModel,
    estimate_prices,
    evaluate_prices,
    build_price_features,
)
from priceloupe.learning.segments import (
    assign_segments,
    profile_segments,
    segment_market,
)
from priceloupe.schema import LISTING_SCHEMA
from priceloupe.streaming.appraisals import train_appraiser

_LISTINGS_HELP = "Parquet listings with unique ids"
_NEW_MODEL_HELP = "new folder for the model"
_MODEL_HELP = "folder of a trained model"


def register(commands: Commands) -> None:
    """Register the model subcommands."""
    commands.add(
        "train-prices", _train_prices, listings=_LISTINGS_HELP, model=_NEW_MODEL_HELP
    )
    commands.add(
        "train-brands", _train_brands, listings=_LISTINGS_HELP, model=_NEW_MODEL_HELP
    )
    commands.add(
        "train-segments",
        _train_segments,
        listings=_LISTINGS_HELP,
        model=_NEW_MODEL_HELP,
    )
    commands.add(
        "train-appraiser",
        _train_appraiser,
        listings=_LISTINGS_HELP,
        model=_NEW_MODEL_HELP,
    )
    prediction_handlers = {
        "predict-prices": _predict_prices,
        "predict-brands": _predict_brands,
        "predict-segments": _predict_segments,
    }
    for name, handler in prediction_handlers.items():
        add_output_option(
            commands.add(name, handler, listings=_LISTINGS_HELP, model=_MODEL_HELP)
        )


def _train_prices(spark: SparkSession, args: Namespace) -> None:
    """Train and save a price model, then print model and baseline errors on held-out listings."""
    listings_df = spark.read.schema(LISTING_SCHEMA).parquet(args.listings)
    evaluate_prices(estimate_prices(listings_df, save_to=args.model)).show()


def _train_brands(spark: SparkSession, args: Namespace) -> None:
    """Train and save a brand classifier, then print its accuracy on held-out listings."""
    listings_df = spark.read.schema(LISTING_SCHEMA).parquet(args.listings)
    evaluate_brands(predict_brands(listings_df, save_to=args.model)).show()


def _train_appraiser(spark: SparkSession, args: Namespace) -> None:
    """Train a price model on the full catalog and save the artifacts needed to score the feed."""
    train_appraiser(
        spark.read.schema(LISTING_SCHEMA).parquet(args.listings), args.model
    )


def _train_segments(spark: SparkSession, args: Namespace) -> None:
    """Train and save a market segmentation model, then print a profile of each segment."""
    listings_df = spark.read.schema(LISTING_SCHEMA).parquet(args.listings)
    profile_segments(segment_market(listings_df, save_to=args.model)).orderBy(
        "segment"
    ).show()


def _predict_segments(spark: SparkSession, args: Namespace) -> None:
    """Assign listings to market segments with a saved model."""
    listings_df = spark.read.schema(LISTING_SCHEMA).parquet(args.listings)
    print_or_save(
        assign_segments(listings_df, args.model).select("id", "segment"), args.output
    )


def _predict_prices(spark: SparkSession, args: Namespace) -> None:
    """Predict listing prices with a saved model."""
    listings_df = spark.read.schema(LISTING_SCHEMA).parquet(args.listings)
    predictions_df = PriceModel.load(spark, args.model).predict(
        build_price_features(listings_df)
    )
    print_or_save(predictions_df.select("id", "predicted_price"), args.output)


def _predict_brands(spark: SparkSession, args: Namespace) -> None:
    """Predict listing brands with a saved model."""
    listings_df = spark.read.schema(LISTING_SCHEMA).parquet(args.listings)
    print_or_save(BrandModel.load(spark, args.model).predict(listings_df), args.output)
