"""Co-occurrence and frequent itemset analysis of charges issued in the same stop."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.operators.counting import count_by
from stoplake.operators.frames import local_frame, filter_not_null
from stoplake.workspace import materialize


def find_charge_pairs(df: DataFrame) -> DataFrame:
    """Return each pair of co-occurring charges with its ``lift``, the ratio of observed to expected frequency.

    Stops are first aggregated by charge set, so pairs are generated once per distinct set. The number of pairs
    therefore depends on the distinct charge sets, not on the number of rows or stops.
    """
    charge_sets = materialize(
        count_by(_collect_charges_per_stop(df), "charges", total="stops"), "charge-sets"
    )
    exploded = charge_sets.select(
        "*", F.posexplode("charges").alias("index", "charge_a")
    )
    charge_counts = exploded.groupBy("charge_a").agg(F.sum("stops").alias("stops_a"))

    remaining_charges = F.slice("charges", F.col("index") + 2, F.size("charges"))
    # Rebalance to avoid skew: otherwise one task would generate all the pairs of a very large charge set.
    pairs = exploded.hint("rebalance", "charges", "index").withColumn(
        "charge_b", F.explode(remaining_charges)
    )
    pair_counts = (
        pairs.groupBy("charge_a", "charge_b")
        .agg(F.sum("stops").alias("together"))
        .join(charge_counts, "charge_a")
        .join(charge_counts.toDF("charge_b", "stops_b"), "charge_b")
    )
    total_stops = charge_sets.agg(F.sum("stops")).scalar()
    lift = (
        F.col("together").cast("double")
        * total_stops
        / (F.col("stops_a").cast("double") * F.col("stops_b"))
    )
    return pair_counts.select(
        "charge_a", "charge_b", "together", "stops_a", "stops_b", lift.alias("lift")
    )


def find_frequent_charge_sets(
    df: DataFrame, min_stops: int = 5, support_divisor: int = 2000
) -> DataFrame:
    """Find charge sets of any size with at least ``min_stops`` stops and at least ``1 / support_divisor`` support."""
    baskets = materialize(_collect_charges_per_stop(df).select("charges"), "baskets")
    total_stops = baskets.count()
    min_count = max(min_stops, ceil(total_stops / support_divisor))
    if min_count > total_stops:
        itemsets = local_frame(df.sparkSession, [], "items array<string>, freq bigint")
    else:
        # FP-growth uses ceil(minSupport * total_stops); subtract 0.5 so floating-point error cannot raise the threshold.
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        fp_growth = FPGrowth(
            itemsCol="charges",
            minSupport=(min_count - 0.5) / total_stops,
            numPartitions=num_partitions,
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        F.sort_array("items").alias("charges"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("stops"),
        (F.col("freq") / total_stops).alias("support"),
    )


def _collect_charges_per_stop(df: DataFrame) -> DataFrame:
    """Collect each stop's distinct charges. Map-side deduplication keeps repeated charges from inflating the shuffle."""
    charges = F.sort_array(F.collect_set("charge")).alias("charges")
    return filter_not_null(df, "seq_id", "charge").groupBy("seq_id").agg(charges)
