"""Plans that run each corpus operator on a full table with production settings and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.llm import sharding, tables, warc
from stoplake.llm.decontamination import summarize_contamination, find_leaks
from stoplake.llm.documents import text_or_empty
from stoplake.llm.exact_dedup import find_exact_duplicates
from stoplake.llm.license_scan import LICENSE_NAMES, with_licenses
from stoplake.llm.mixing import Mix, mix_sources
from stoplake.llm.quality import fit_quality_model
from stoplake.llm.salting import salted_lookup, with_salt
from stoplake.llm.secret_scan import LITERAL, PATTERNS, with_secrets
from stoplake.llm.simhash import near_duplicates
from stoplake.llm.substring_dedup import remove_repeated_passages
from stoplake.workspace import materialize, scratch_path

NUM_SHARDS = 8
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
# Pages have no fetch timestamp, so their WARC records use the Unix epoch.
UNKNOWN_CAPTURE_DATE = "1970-01-01T00:00:00Z"


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials and return counts by kind, a digest of the pattern matches, and all spans."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return with_secrets(tables.documents(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda secret: secret["kind"] != LITERAL)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(LITERAL),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(tables.documents(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through normalised WARC archives, resolving each revisit to its referenced record's payload."""
    raw_dir = scratch_path(spark, "whole-archives")
    splittable_dir = scratch_path(spark, "splittable-archives")
    warc.write_archives(
        tables.pages(spark, data_dir),
        raw_dir,
        UNKNOWN_CAPTURE_DATE,
        revisit_bytes=1_000,
    )
    warc.normalize_archives(spark, raw_dir, splittable_dir)

    raw_records = warc.read_records(
        warc.read_index(spark, splittable_dir), splittable_dir
    )
    digests = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialize(
        raw_records.withColumns(digests).drop("payload", "url", "date"), "records"
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        records.filter(~is_revisit)
        .select("record_id", F.col("page_id").alias("holder"), *digests)
        .distinct()
    )
    pages = records.select(
        "page_id",
        "record_type",
        F.coalesce("refers_to_record", "record_id").alias("record_id"),
    )
    pages = with_salt(pages, "page_id")
    resolved = salted_lookup(
        pages, "record_id", pages.select("record_id", "salt").distinct(), responses
    )
    return resolved.select(
        "page_id",
        *digests,
        "record_type",
        F.when(is_revisit, F.col("holder")).alias("refers_to"),
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build the production mix: source weights cycle through 5, 2, 1, with a 150% word budget and a two-epoch cap."""
    weight = F.get(F.lit([5, 2, 1]), (F.col("source_rank") % 3).cast("int"))
    return mix_sources(docs, weight, budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document, with its source's size and target."""
    usage = build_standard_mix(tables.documents(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def slot_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to eight byte-balanced shards and read them back. ``slot`` is the position within a shard."""
    docs = tables.documents(spark, data_dir)
    out_dir = scratch_path(spark, "shards")
    shards = sharding.write_shards(
        docs,
        sharding.create_slot_map(docs, f"{out_dir}/map", NUM_SHARDS),
        f"{out_dir}/data",
    )
    return shards.select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and a digest of its remaining text."""
    deduplicated = remove_repeated_passages(
        tables.documents(spark, data_dir), window_words=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise licences per document: exact match positions of the four common names, all labels and the top score."""

    def format_labels(notices_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{notices_col}.label")), ",")

    names = [notice.phrase for notice in LICENSE_NAMES]
    scanned = with_licenses(tables.documents(spark, data_dir)).select(
        "doc_id", "licenses.*"
    )
    exact_matches = F.filter(
        "notices", lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(names)
    )
    return scanned.withColumn("names", exact_matches).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.word").alias("first_word"),
        F.array_max("names.word").alias("last_word"),
        format_labels("names").alias("base_labels"),
        format_labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicates(
        tables.documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how closely they match."""
    docs = tables.documents(spark, data_dir)
    return summarize_contamination(
        docs, find_leaks(docs, tables.benchmark(spark, data_dir))
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the corpus's weak labels and return each document's quality score and ``keep`` flag."""
    docs = tables.documents(spark, data_dir)
    return (
        fit_quality_model(docs)
        .with_quality(docs)
        .select("doc_id", "quality_score", "keep")
    )


PLANS = {
    plan.__name__: plan
    for plan in (
        secret_scan,
        exact_dedup,
        warc_round_trip,
        source_mix,
        slot_sharding,
        substring_dedup,
        license_scan,
        simhash_dedup,
        decontamination,
        quality_classifier,
    )
}
