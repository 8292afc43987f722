"""Cluster free-text offence descriptions into themes without a predefined offence list or cluster count.

Officers abbreviate, mistype or extend standard phrases. A normalized phrase (``wording``) therefore becomes a cluster
seed (``founder``) unless it is a variant of a more frequent phrase, and every other phrase joins the cluster it
overlaps most. Comparisons are pairwise, so a rare offence forms its own theme regardless of dataset size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.functions.measures import weighted_mode, sum_columns
from stoplake.functions.text import consonant_skeleton
from stoplake.operators.components import with_components
from stoplake.operators.counting import count_by, ranking_order, with_share
from stoplake.operators.similarity import trigram_overlaps, with_ranked_trigrams
from stoplake.workspace import materialize

# Minimum overlap for a phrase to be a variant of an equally frequent one. Relatively rare phrases are more likely to
# be typos, so the threshold drops by OVERLAP_STEP for each halving of relative frequency, down to MIN_MEMBER_OVERLAP.
MIN_VARIANT_OVERLAP = 0.8
OVERLAP_STEP = 0.05
MIN_MEMBER_OVERLAP = 0.5

# Minimum trigram count in the overlap denominator, to prevent chance matches on very short texts.
_MIN_TRIGRAMS = 6


def assign_description_themes(df: DataFrame, first_pass_size: int = 100) -> DataFrame:
    """Return each distinct description with its ``total`` and ``theme``, the most frequent description in its cluster.

    Unmatched phrases form singleton themes, so none are dropped. Most phrases are variants of one of the
    ``first_pass_size`` most frequent phrases, and only the remainder are compared against the full set. The cluster
    seeds do not depend on ``first_pass_size``.
    """
    descriptions = count_by(df, "description").withColumn(
        "outline", consonant_skeleton(F.col("description"))
    )
    descriptions = materialize(
        descriptions.withColumn("wording", F.md5("outline")), "descriptions"
    )
    sort_key = F.struct(
        F.negative("total").alias("rarity"),
        F.length("outline").alias("length"),
        "wording",
    )
    phrases = (
        descriptions.groupBy("wording", "outline")
        .agg(*sum_columns("total"))
        .withColumn("rank", sort_key)
    )
    phrases = materialize(
        with_ranked_trigrams(phrases, "wording", "outline"), "wordings"
    )

    variant_sources = _find_variant_sources(
        phrases,
        materialize(
            phrases.orderBy("rank").limit(first_pass_size), "commonest-wordings"
        ),
    )
    unmatched = materialize(
        phrases.join(variant_sources, "wording", "left_anti"), "undecided-wordings"
    )
    variant_sources = variant_sources.union(_find_variant_sources(unmatched, phrases))
    seeds = materialize(
        unmatched.join(variant_sources, "wording", "left_anti"), "founders"
    )

    # A variant that matches no seed inherits the cluster of its source phrase.
    nearest_seeds = _select_best_match(_find_similar_pairs(phrases, seeds), "founder")
    edges = variant_sources.join(nearest_seeds, "wording", "left").select(
        "wording", F.coalesce("founder", "source")
    )
    clustered = with_components(descriptions, "wording", edges).withColumnRenamed(
        "component", "founder"
    )
    clustered = materialize(
        clustered.select("description", "total", "founder"), "theme-members"
    )
    theme_names = materialize(
        clustered.groupBy("founder").agg(weighted_mode("description").alias("theme")),
        "theme-names",
    )
    return clustered.join(theme_names, "founder").drop("founder")


def rank_themes(df: DataFrame) -> DataFrame:
    """Rank themes by descending violation count. ``exact_total`` counts only the theme's most frequent description."""
    by_theme = assign_description_themes(df).groupBy("theme")
    themes = by_theme.agg(
        *sum_columns("total"),
        F.max("total").alias("exact_total"),
        F.count("*").alias("spellings")
    )
    return with_share(themes).orderBy(*ranking_order("total", "theme"))


def _find_variant_sources(phrases: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return phrases that are variants of a higher-ranked candidate, with the best such match as ``source``."""
    rank_cols = ("wording", "total", "rank")
    pairs = _find_similar_pairs(phrases, candidates).join(
        phrases.select(*rank_cols), "wording"
    )
    pairs = pairs.join(
        candidates.select(*rank_cols).toDF("other", "other_total", "other_rank"),
        "other",
    )
    min_overlap = MIN_VARIANT_OVERLAP - OVERLAP_STEP * F.log2(
        F.col("other_total") / F.col("total")
    )
    variants = pairs.filter(
        (F.col("other_rank") < F.col("rank")) & (F.col("overlap") >= min_overlap)
    )
    return materialize(_select_best_match(variants, "source"), "variants")


def _find_similar_pairs(phrases: DataFrame, candidates: DataFrame) -> DataFrame:
    return trigram_overlaps(
        phrases, candidates, "wording", MIN_MEMBER_OVERLAP, _MIN_TRIGRAMS
    )


def _select_best_match(pairs: DataFrame, output_col: str) -> DataFrame:
    return pairs.groupBy("wording").agg(
        F.max(F.struct("overlap", "shared", "other"))["other"].alias(output_col)
    )
