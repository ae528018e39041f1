"""Label distributions, frequent itemsets and association rules from the featured table."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    count_if,
    explode,
    hour,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from airloom import schema
from airloom.functions import calendar
from airloom.functions.labels import COMPASS_POINTS
from airloom.guidelines import LEVELS, SAFE
from airloom.operators.itemsets import Vocabulary, find_frequent_itemsets
from airloom.sources.scratch import materialize_with_metrics

RAISED_LABELS = Vocabulary(dict.fromkeys(schema.LABELLED_MEASURES, LEVELS[1:]))
MIN_SUPPORT = Fraction(1, 100)

CONDITIONS = {
    **dict.fromkeys(("sp_label", "ws_label", "temp_label", "hum_label"), LEVELS),
    "wd_dir": COMPASS_POINTS,
    "time_of_day": tuple(calendar.DAY_PERIODS),
    "dayType": calendar.DAY_TYPES,
}
TARGETS = ("ox", "pm25")
MIN_HIT_SHARE = Fraction(2, 1000)
MIN_LIFT = Fraction(3, 2)


def label_distribution(featured: DataFrame) -> DataFrame:
    """Compute the count and share of readings per severity level, prefecture, year and measure."""
    keys = ["prefecture_en", "year", "measure"]
    labelled_total = F.sum("readings").over(Window.partitionBy(*keys))
    return (
        featured.unpivot(
            ["prefecture_en", "year"], _labels_by_measure(), "measure", "label"
        )
        .filter(isnotnull("label"))
        .groupBy(*keys, "label")
        .agg(F.count("*").alias("readings"))
        .withColumn("share", col("readings") / labelled_total)
    )


def frequent_label_sets(
    labelled: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Find itemsets of elevated labels that occur in at least ``min_support`` of all readings."""
    baskets, metrics = materialize_with_metrics(
        labelled.select(*_labels_by_measure()).select(
            RAISED_LABELS.basket().alias("basket")
        )
    )
    return find_frequent_itemsets(
        baskets, math.ceil(min_support * metrics["rows"])
    ).select(
        RAISED_LABELS.describe(col("basket")).alias("items"),
        bit_count("basket").alias("item_count"),
        "support",
    )


def exceedance_condition_rules(
    labelled: DataFrame,
    min_hit_share: Fraction = MIN_HIT_SHARE,
    min_lift: Fraction = MIN_LIFT,
) -> DataFrame:
    """Mine association rules linking weather and calendar conditions to guideline exceedances.

    Readings are pre-aggregated by their full combination of conditions, giving at most about
    140,000 groups. Each combination is then exploded into its subsets and the counts are summed.
    """
    vocabulary = Vocabulary(CONDITIONS)
    basket = col("basket")
    with_calendar = labelled.withColumns(
        {
            "time_of_day": calendar.time_of_day(hour("obsdate")),
            "dayType": calendar.flag_label(
                calendar.is_weekend("obsdate"), calendar.DAY_TYPES
            ),
        }
    )
    count_aggs = {}
    for target in TARGETS:
        count_aggs[f"{target}_matches"] = F.count(f"{target}_label")
        count_aggs[f"{target}_hits"] = count_if(col(f"{target}_label") != SAFE)
    sum_aggs = {name: F.sum(name) for name in count_aggs}
    grouped = with_calendar.groupBy(vocabulary.basket().alias("basket"))
    combinations, totals = materialize_with_metrics(
        grouped.agg(*(expr.alias(name) for name, expr in count_aggs.items())),
        **sum_aggs,
    )
    subsets = combinations.repartition(
        labelled.sparkSession.sparkContext.defaultParallelism
    )
    for name in CONDITIONS:
        basket_variants = array(
            basket, basket.bitwiseAND(~sum(vocabulary.bits_of(name)))
        )
        subsets = subsets.withColumn("basket", explode(array_distinct(basket_variants)))
    itemset_counts = subsets.groupBy(basket).agg(
        *(expr.alias(name) for name, expr in sum_aggs.items())
    )

    def build_rule(target: str) -> Column:
        matches = col(f"{target}_matches")
        hits = col(f"{target}_hits")
        total_matches = totals[f"{target}_matches"] or 1
        total_hits = totals[f"{target}_hits"] or 1
        base_rate = Fraction(total_hits, total_matches)
        confidence = try_divide(hits, matches)
        is_frequent = hits >= max(math.ceil(min_hit_share * total_matches), 1)
        return struct(
            lit(target).alias("target"),
            basket.alias("conditions"),
            matches.alias("matches"),
            hits.alias("hits"),
            confidence.alias("confidence"),
            (confidence / float(base_rate)).alias("lift"),
            (is_frequent & _meets_min_ratio(hits, matches, min_lift * base_rate)).alias(
                "holds"
            ),
        )

    return (
        itemset_counts.filter(basket != 0)
        .select(inline(array(*(build_rule(target) for target in TARGETS))))
        .filter("holds")
        .withColumn("conditions", vocabulary.describe(col("conditions")))
        .drop("holds")
    )


def _labels_by_measure() -> list[Column]:
    return [col(f"{name}_label").alias(name) for name in schema.LABELLED_MEASURES]


def _meets_min_ratio(count: Column, total: Column, min_ratio: Fraction) -> Column:
    """Test ``count / total >= min_ratio`` exactly, in decimals sized for trillions of rows."""

    def to_decimal(value: Column | int) -> Column:
        return lit(value).cast("decimal(18, 0)")

    return to_decimal(count) * to_decimal(min_ratio.denominator) >= to_decimal(
        total
    ) * to_decimal(min_ratio.numerator)
