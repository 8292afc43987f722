"""Fuzzy string matching using equi-joins on deletion variants and trigrams, avoiding all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stoplake.functions.text import trigrams
from stoplake.operators.counting import count_by
from stoplake.workspace import materialize


def single_edit_edges(
    df: DataFrame, key: str, text: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return edges ``(a, b)`` of ``key`` values whose connected components are the texts linked by single edits.

    An edit inserts, deletes or substitutes one code point. Texts are linked only if they match on the ``within``
    columns, and must be distinct in each such group. Texts that differ by a substitution are equal once that position
    is deleted. Each links to one representative rather than to all the others, so edges scale with total text length.
    """
    text_col = F.col(text)
    delete_pos = F.col("cut")
    node = F.col("a")
    # Position 0 deletes nothing and represents the original text.
    variant = F.when(delete_pos == 0, text_col).otherwise(
        F.overlay(text_col, F.lit(""), delete_pos, 1)
    )
    positions_df = df.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    )
    variants_df = positions_df.select(
        *within, F.col(key).alias("a"), delete_pos, variant.alias("rest")
    )

    # A window partition has at most one text per position and character, so its size is independent of the row count.
    variant_window = Window.partitionBy(*within, "rest").orderBy(delete_pos)
    deletion_match = F.min(F.when(delete_pos == 0, node)).over(variant_window)
    substitution_match = F.min(node).over(
        variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return variants_df.select(
        node, F.coalesce(deletion_match, substitution_match).alias("b")
    ).filter(node != F.col("b"))


def with_ranked_trigrams(df: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``grams``, the trigrams of ``text`` sorted by ascending document frequency. ``key`` must be unique."""
    postings = df.select(key, F.explode(trigrams(F.col(text))).alias("gram"))
    frequencies_df = postings.join(
        materialize(count_by(postings, "gram"), "trigram-counts"), "gram"
    )
    grams = F.sort_array(F.collect_list(F.struct("total", "gram")))["gram"]
    return df.join(frequencies_df.groupBy(key).agg(grams.alias("grams")), key, "left")


def trigram_overlaps(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    min_overlap: float,
    min_size: int = 1,
) -> DataFrame:
    """Find ``(key, other)`` pairs with an ``overlap`` of at least ``min_overlap``, and their ``shared`` trigram count.

    Both inputs need ``key`` and the ``grams`` from ``with_ranked_trigrams``. The overlap coefficient is the shared
    count divided by the shorter text's trigram count, or by ``min_size`` if that is larger. Prefix filtering limits
    the candidates: if the longer text may lack m of the shorter's trigrams, it must contain one of the m + 1 rarest.
    Joining on only those loses no matches and avoids generating candidates from common trigrams.
    """

    def build_postings(df: DataFrame, key_alias: str, prefix_only: bool) -> DataFrame:
        size = F.size("grams")
        min_shared = F.ceil(
            min_overlap * F.greatest(size, F.lit(min_size)) - 1e-9
        ).cast("int")
        grams = (
            F.slice("grams", 1, F.greatest(size - min_shared + 1, F.lit(0)))
            if prefix_only
            else F.col("grams")
        )
        return df.select(
            F.col(key).alias(key_alias),
            size.alias(f"{key_alias}_size"),
            F.explode(grams).alias("gram"),
        )

    is_shorter = F.col(f"{key}_size") <= F.col("other_size")
    left_shorter = (
        build_postings(left_df, key, True)
        .join(build_postings(right_df, "other", False), "gram")
        .filter(is_shorter)
    )
    left_longer = (
        build_postings(left_df, key, False)
        .join(build_postings(right_df, "other", True), "gram")
        .filter(~is_shorter)
    )
    candidates = (
        left_shorter.union(left_longer)
        .select(key, "other")
        .filter(F.col(key) != F.col("other"))
        .distinct()
    )

    pairs = candidates.join(left_df.select(key, "grams"), key)
    pairs = pairs.join(
        right_df.select(key, "grams").toDF("other", "other_grams"), "other"
    )
    shared = F.size(F.array_intersect("grams", "other_grams"))
    overlap = shared / F.greatest(
        F.least(F.size("grams"), F.size("other_grams")), F.lit(min_size)
    )
    return pairs.select(
        key, "other", shared.alias("shared"), overlap.alias("overlap")
    ).filter(F.col("overlap") >= min_overlap)
