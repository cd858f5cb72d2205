"""The five price statistics and the two sets of aggregation rules used to compute them."""

from dataclasses import dataclass


@dataclass(frozen=True)
class AggregationRules:
    """Aggregation settings that differ between saved reports and running statistics.

    Null prices are always skipped. The minimum always ignores zeros, while the maximum and the
    sample standard deviation include them.

    Attributes:
        zeros_in_averages: Whether mean and median count a price on request as zero, which lowers
            both.
        lone_deviation: The standard deviation to report for fewer than two prices.
    """

    zeros_in_averages: bool
    lone_deviation: float | None


REPORT_RULES = AggregationRules(zeros_in_averages=False, lone_deviation=0.0)
RUNNING_RULES = AggregationRules(zeros_in_averages=True, lone_deviation=None)

PRICE_STATISTICS = (
    "mean_price",
    "median_price",
    "stddev_price",
    "max_price",
    "min_price",
)

# Statistics that need only constant-size state per key rather than a sketch.
EXACT_STATISTICS = ("mean_price", "stddev_price", "max_price", "min_price")
