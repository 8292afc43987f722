"""Mix sources to target weights on a low-discrepancy schedule, using only the DataFrame API.

Each source's documents are shuffled and concatenated once per epoch, then split into blocks of equal word count. The
schedule assigns slot ``i`` to the source whose cumulative weight interval contains the ``i``-th van der Corput point,
and a source's n-th slot gets its n-th block. The full mix therefore meets its target word counts exactly, and any
contiguous range of it has approximately the same proportions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.llm.documents import (
    WORD_PATTERN,
    document_key,
    replicate_documents,
    text_or_empty,
)
from stoplake.llm.offsets import hash_range_bucket, with_offset, with_sorted_offset
from stoplake.llm.salting import salted_lookup, with_salt
from stoplake.workspace import materialize

# Bin points into cells of 2 ** _CELL_BITS so that the range join to sources can run as an equi-join.
_CELL_BITS = 10
# Slots are ranked in buckets of size 2 ** _SECTION_BITS.
_SECTION_BITS = 16


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a source mix.

    ``documents`` has one row per input row: doc_id, source, size, source_size and the source's target.
    ``pieces`` defines the training order: sorted by ``slot`` and ``position``, each row selects ``words`` words of
    ``doc_id`` starting at ``first_word``. Slot numbers have gaps. Each slot holds a full block, except a source's last.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with a ``taken`` column: the number of words sampled from each, including repeats."""
        sampled_words = self.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        return self.documents.join(sampled_words, "row", "left").fillna(0, ["taken"])

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Replicate each row of ``docs`` as many times as it is sampled, rounding partial copies half up."""
        copies = F.sum(F.round(F.try_divide("taken", "size"))).alias("copies")
        return replicate_documents(
            docs, document_key("source"), self.usage().groupBy("identity").agg(copies)
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2_048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``docs`` (doc_id, text, source) sized at ``budget`` times their total word count.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (zero-based, in code point order,
    nulls last). The budget is allocated by weight, with each source capped at ``max_epochs`` times its size; any excess
    is redistributed until no source exceeds its cap. Sources without a positive weight are not sampled.

    A null source is treated as a separate source. Null and empty texts have no words and are never sampled; long texts
    span as many blocks as needed. Duplicate rows and rows with null ids are ordinary documents, each shuffled
    independently. The result depends on the rows and ``seed``, not on partitioning. Empty input gives an empty mix,
    and extra columns are ignored.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = docs.select(
        row_id, document_key("source"), F.col("source").cast("string"), word_count
    )
    doc_sizes = with_salt(materialize(doc_sizes, "sizes"), "row")

    subtotals = materialize(
        doc_sizes.groupBy("source", "salt").agg(F.sum("size").alias("size")),
        "source-shares",
    )
    totals = subtotals.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_sorted_offset(
        totals, "source_rank", F.lit(1), F.asc_nulls_last("source")
    )
    weighted = materialize(
        ranked.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0))),
        "weights",
    )
    sources = _with_blocks(_with_targets(weighted, budget, max_epochs), block_words)

    source_info = sources.select(
        "source", "source_rank", "source_size", "target", "quota"
    )
    # Number duplicate rows; otherwise they would share a sort key, be adjacent in the mix and land in the same task.
    numbered = with_offset(
        doc_sizes, "copy", F.lit(1), ["identity"], F.col("salt"), ["row"]
    )
    documents = salted_lookup(numbered, "source", subtotals, source_info).withColumn(
        "doc_id", F.col("identity.doc_id")
    )
    documents = materialize(documents, "documents")
    pieces = _split_into_blocks(documents, block_words, seed).join(
        _build_schedule(sources), ["source_rank", "block"]
    )
    return Mix(documents, pieces.drop("source_rank"))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources fill the budget."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(weight * scale, cap.cast("double"))
            )
        scale = next_scale


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and its cumulative weight interval, measured in blocks."""
    quota = F.round("target").cast("long")
    quotas = sources.withColumns(
        {
            "quota": quota,
            "blocks": _integer_divide(quota + block_words - 1, block_words),
        }
    )
    return materialize(
        with_sorted_offset(
            quotas, "first_point", F.col("blocks"), F.col("source_rank")
        ),
        "sources",
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Return one row per used ``slot``, with its ``source_rank`` and ``block`` (its rank among that source's slots).

    The first 2 ** n van der Corput points cover every multiple of 2 ** -n once, so each source gets exactly one slot
    per block. Slots whose points fall beyond the last source's interval are unused.
    """
    num_bits = max((sources.agg(F.sum("blocks")).first()[0] or 0) - 1, 1).bit_length()
    point = F.conv(F.reverse(F.lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(1 << num_bits).select(
        F.col("id").alias("slot"), point.alias("point")
    )

    first = F.col("first_point")
    last = F.col("first_point") + F.col("blocks") - 1
    cells = F.sequence(F.shiftright(first, _CELL_BITS), F.shiftright(last, _CELL_BITS))
    intervals = sources.filter(F.col("blocks") > 0).withColumn("cell", F.explode(cells))
    in_interval = (F.shiftright("point", _CELL_BITS) == F.col("cell")) & F.col(
        "point"
    ).between(first, last)
    slots = points.join(intervals, in_interval).select("slot", "source_rank")
    return with_offset(
        slots,
        "block",
        F.lit(1),
        ["source_rank"],
        F.shiftright("slot", _SECTION_BITS),
        ["slot"],
    )


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document segments in each ``block`` of each source, up to the source's quota."""
    last_epoch = _integer_divide(F.col("quota") - 1, F.col("source_size"))
    samples = documents.filter((F.col("size") > 0) & (F.col("quota") > 0))
    samples = samples.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    samples = samples.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "identity", "copy")
    )
    offsets = with_offset(
        samples,
        "offset",
        F.col("size"),
        ["source_rank", "epoch"],
        hash_range_bucket("draw"),
        ["draw", "identity", "copy"],
    )

    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    end = F.least(start + F.col("size"), F.col("quota"))
    blocks = F.sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    segment_end = F.least(end, block_start + block_words)
    segments = offsets.filter(start < F.col("quota")).withColumn(
        "block", F.explode(blocks)
    )
    return segments.select(
        *("source_rank", "source", "block", "epoch", "row", "doc_id"),
        (segment_start - block_start).alias("position"),
        (segment_start - start).alias("first_word"),
        (segment_end - segment_start).alias("words"),
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
