"""Entity resolution for free-text locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.functions import text
from stoplake.functions.folding import normalize_for_collation
from stoplake.functions.geo import grid_cell, has_valid_coordinates
from stoplake.functions.measures import weighted_mode, count_flagged, sum_columns
from stoplake.operators.components import with_components
from stoplake.operators.counting import count_by
from stoplake.operators.frames import filter_not_null, with_shuffle_hint
from stoplake.operators.medians import median_positions
from stoplake.operators.proximity import join_within_distance
from stoplake.operators.similarity import single_edit_edges
from stoplake.workspace import materialize

# Standard abbreviations for words in road names.
ROAD_ABBREVIATIONS = {
    "avenue": "ave",
    "boulevard": "blvd",
    "court": "ct",
    "drive": "dr",
    "highway": "hwy",
    "lane": "ln",
    "parkway": "pkwy",
    "road": "rd",
    "route": "rt",
    "street": "st",
}

# Maximum distance for matching a road-only location to an intersection or address on that road.
MATCH_RADIUS_METRES = 100
# Normalized locations one edit apart match if they are in the same or adjacent grid cells, each about 100 metres wide.
_TYPO_CELLS_PER_DEGREE = 1000
# Typo matching explodes to one row per character after its last shuffle, so Spark cannot size these tasks itself.
_LOCATIONS_PER_TASK = 10_000


def count_by_intersection(rows: DataFrame) -> DataFrame:
    """Count rows and accidents per intersection, ignoring case, separator and road order.

    Each distinct location string is parsed only once.
    """
    parts = F.split(text.collapse_whitespace(F.upper("location")), "[/@&]| AT ", 2)
    roads = F.sort_array(
        F.array_remove(F.transform(parts, lambda part: F.trim(part)), "")
    )
    locations = _count_by_location(rows).withColumn("roads", roads)
    # Filter out non-intersections last, since Spark would push an earlier predicate down to the raw rows.
    intersections = locations.groupBy(
        F.when(F.size("roads") == 2, F.col("roads")).alias("pair")
    ).agg(
        *sum_columns("total", "accidents"),
        F.count_if(F.size("roads") == 2).alias("spellings"),
    )
    return intersections.filter(F.col("spellings") > 0).select(
        F.get("pair", 0).alias("road_a"),
        F.get("pair", 1).alias("road_b"),
        "total",
        "accidents",
        "spellings",
    )


def resolve_locations(rows: DataFrame) -> DataFrame:
    """Map each location string to a canonical ``place``, with that place's totals and coordinates.

    Two locations match if they name the same roads; if they are nearby and differ by a single edit outside any
    number; or if one names only a road and the other is the nearest intersection or address on it. The most frequent
    spelling becomes the canonical name.
    """
    locations = materialize(
        _with_normalized_location(_count_by_location(rows)), "spellings"
    )
    points = rows.filter(has_valid_coordinates()).join(
        with_shuffle_hint(locations.select("location", "wording")), "location"
    )
    positions = materialize(median_positions(points, "wording"), "located-wordings")

    edges = _find_typo_links(positions).union(_find_road_only_links(positions))
    locations_with_coords = locations.join(
        with_shuffle_hint(positions), "wording", "left"
    )
    clustered = materialize(
        with_components(locations_with_coords, "wording", edges), "places"
    )
    places = clustered.groupBy("component").agg(
        weighted_mode("location").alias("place"),
        F.count("*").alias("place_spellings"),
        F.sum("total").alias("place_total"),
        F.sum("accidents").alias("place_accidents"),
        F.max_by(
            F.struct("latitude", "longitude"), F.struct("points", "wording")
        ).alias("position"),
    )
    return clustered.join(with_shuffle_hint(places), "component").select(
        "location",
        "total",
        "place",
        "place_spellings",
        "place_total",
        "place_accidents",
        "position.*",
    )


def _count_by_location(rows: DataFrame) -> DataFrame:
    by_location = filter_not_null(rows, "location").groupBy("location")
    return by_location.agg(
        F.count("*").alias("total"), count_flagged("accident").alias("accidents")
    )


def _with_normalized_location(locations: DataFrame) -> DataFrame:
    """Add ``wording``: the location's normalized road names, sorted and joined by ``/``.

    Text after a comma or line break in a road name is ignored as a remark. Locations with no road name fall back to
    their collation-normalized text.
    """

    def normalize_road_name(road: Column) -> Column:
        words = text.extract_matches(F.replace(road, F.lit("'")), r"[\p{L}\p{N}]+")
        return F.array_join(
            F.transform(
                words, lambda word: text.replace_aliases(word, ROAD_ABBREVIATIONS)
            ),
            " ",
        )

    raw_roads = F.split(
        F.regexp_replace("folded", r"[,\r\n][^/@&]*", ""), r"(?U)[/@&]|\s(?:at|and)\s"
    )
    roads = F.sort_array(
        F.array_distinct(
            F.array_remove(F.transform(raw_roads, normalize_road_name), "")
        )
    )
    match_key = F.coalesce(F.nullif(F.array_join(roads, "/"), F.lit("")), "folded")
    return (
        locations.withColumn("folded", normalize_for_collation("location"))
        .withColumn("wording", match_key)
        .drop("folded")
    )


def _find_typo_links(positions: DataFrame) -> DataFrame:
    """Link nearby normalized locations that contain the same numbers and are one edit apart.

    Each location gets a blocking key for the four 2x2 grid blocks containing its cell, so adjacent cells always share
    a block.
    """
    lat_cell, lon_cell = (
        grid_cell(axis, _TYPO_CELLS_PER_DEGREE) for axis in ("latitude", "longitude")
    )
    blocking_keys = (
        F.xxhash64(lat_cell + dy, lon_cell + dx, "numbers")
        for dy in (0, 1)
        for dx in (0, 1)
    )
    with_numbers = positions.withColumn(
        "numbers", text.extract_matches(F.col("wording"), r"\w*\d\w*")
    )
    num_partitions = max(
        positions.sparkSession.sparkContext.defaultParallelism,
        positions.count() // _LOCATIONS_PER_TASK,
    )
    blocked = with_numbers.select(
        "wording", F.explode(F.array(*blocking_keys)).alias("block")
    ).repartition(num_partitions, "block")
    shared_blocks = count_by(blocked, "block").filter(F.col("total") > 1)
    candidates = blocked.join(with_shuffle_hint(shared_blocks), "block", "left_semi")
    return single_edit_edges(candidates, "wording", "wording", within=["block"])


def _find_road_only_links(positions: DataFrame) -> DataFrame:
    """Link each road-only location to the nearest intersection or address on that road within the match radius."""
    house_number_pattern = r"^\d+ "
    is_specific = F.col("wording").rlike(f"/|{house_number_pattern}")
    roads = F.split(F.regexp_replace("wording", house_number_pattern, ""), "/")
    targets = positions.filter(is_specific).select(
        "wording", "latitude", "longitude", F.explode(roads)
    )
    targets = targets.toDF("target", "latitude", "longitude", "wording")
    # Centres are replicated to nine cells, so use the smaller side: a road has one road-only entry but many targets.
    road_only = positions.filter(~is_specific).withColumnsRenamed(
        {"latitude": "center_lat", "longitude": "center_lon"}
    )
    matches = join_within_distance(targets, road_only, MATCH_RADIUS_METRES, "wording")
    return matches.groupBy("wording").agg(
        F.min_by("target", F.struct("distance", "target"))
    )
