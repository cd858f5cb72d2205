"""Train/test split of labelled listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return true for every fifth id. These listings must be excluded from training."""
    return F.col("id") % _HOLDOUT_MODULUS == 0


def assign_split(label: Column, unlabelled_split: str) -> Column:
    """Return ``unlabelled_split`` for a null label, ``test`` if held out, otherwise ``train``."""
    return (
        F.when(label.isNull(), unlabelled_split)
        .when(is_held_out(), "test")
        .otherwise("train")
    )
