"""Detect and aggregate spelling variants of categorical labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.functions.constants import literal_array
from stoplake.functions.folding import normalize_for_collation
from stoplake.functions.measures import weighted_mode, sum_columns
from stoplake.operators.components import with_components
from stoplake.operators.counting import count_by, ranking_order
from stoplake.operators.similarity import single_edit_edges
from stoplake.schema import NOT_APPLICABLE
from stoplake.workspace import materialize

# Report grouping keys that are not case-normalized during cleaning.
NORMALIZED_LABEL_COLUMNS = ("vehicle_type", "search_outcome", "arrest_type")

# Shorter names cause false matches: GMC and AMC are one edit apart but are different makes.
MIN_FUZZY_MATCH_LENGTH = 4


def count_normalized_labels(rows: DataFrame) -> DataFrame:
    """Count labels, emulating a database collation that ignores case, accents and trailing spaces.

    Each group is labelled with its most frequent spelling. Normalization runs per distinct spelling, not per row.
    """
    labels = rows.unpivot([], list(NORMALIZED_LABEL_COLUMNS), "column_name", "spelling")
    no_search = (F.col("column_name") == "search_outcome") & (
        F.col("folded") == NOT_APPLICABLE.lower()
    )
    # Materialize the counts first, or Spark would push the filter and its normalization down to the raw rows.
    return (
        materialize(count_by(labels, "column_name", "spelling"), "label-counts")
        .withColumn("folded", normalize_for_collation("spelling"))
        .filter(~no_search)
        .groupBy("column_name", "folded")
        .agg(
            weighted_mode("spelling").alias("label"),
            *sum_columns("total"),
            F.count("*").alias("spellings")
        )
    )


def find_make_alias_candidates(
    rows: DataFrame, top_n: int = 30, max_edits: int = 2
) -> DataFrame:
    """Suggest aliases for rare makes within ``max_edits`` edits of one of the ``top_n`` most frequent makes."""
    counts = materialize(count_by(rows, "make"), "make-counts")
    top_makes = [
        row.make
        for row in counts.orderBy(*ranking_order("total", "make"))
        .limit(top_n)
        .collect()
    ]

    def score_candidate(candidate: Column, rank: Column) -> Column:
        distance = F.levenshtein("make", candidate)
        return F.struct(
            distance.alias("distance"), rank.alias("rank"), candidate.alias("suggested")
        )

    return (
        counts.withColumn(
            "nearest",
            F.array_min(F.transform(literal_array(top_makes), score_candidate)),
        )
        .select("make", "total", "nearest.suggested", "nearest.distance")
        .filter(F.col("distance").between(1, max_edits))
    )


def cluster_make_spellings(rows: DataFrame) -> DataFrame:
    """Cluster makes into connected components of single-edit matches, each named after its most frequent make."""
    counts = materialize(count_by(rows, "make"), "make-counts")
    edges = single_edit_edges(
        counts.filter(F.length("make") >= MIN_FUZZY_MATCH_LENGTH),
        key="make",
        text="make",
    )
    clustered = with_components(counts, "make", edges)
    cluster_stats = clustered.groupBy("component").agg(
        weighted_mode("make").alias("group_make"),
        F.count("*").alias("group_size"),
        F.sum("total").alias("group_total"),
    )
    return clustered.join(cluster_stats, "component").drop("component")
