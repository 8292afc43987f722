"""Tests for sharding with virtual slots."""

from collections import Counter, defaultdict

import pytest

from stoplake.llm import sharding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    make_docs_df,
    make_docs_df_from_texts,
)
from tests.support import collect_sorted_tuples, collect_tuples


def shard_sizes(docs, slot_map):
    sizes = Counter()
    for slot, size in collect_tuples(
        docs.select(slot_map.slot(), sharding.record_size())
    ):
        sizes[slot_map.owners[slot]] += size
    return [sizes[shard] for shard in range(slot_map.shards)]


def test_shards_are_balanced_despite_hot_key(spark, tmp_path):
    docs = make_docs_df_from_texts(
        spark,
        [
            generate_text(n % 1_000, 5 + n % 50) if n % 3 else "same " * 40
            for n in range(3_000)
        ],
    )
    slot_map = sharding.create_slot_map(docs, str(tmp_path), shards=8)
    sizes = shard_sizes(docs, slot_map)
    assert len(slot_map.scattered) == 1 and max(sizes) < 1.005 * min(sizes)

    sharded_rows = collect_sorted_tuples(sharding.with_shards(docs, slot_map))
    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for _, text, _, shard, position in sharded_rows:
        positions_by_shard[shard].append(position)
        shards_by_text[text].add(shard)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "same " * 40
    ]
    assert (
        collect_sorted_tuples(sharding.with_shards(docs.repartition(3), slot_map))
        == sharded_rows
    )


def test_rebalancing_moves_few_slots_and_retains_all_versions(spark, tmp_path):
    docs = make_docs_df_from_texts(
        spark, [generate_text(n, 5 + n % 50) for n in range(3_000)]
    )
    map_dir = str(tmp_path)
    initial = sharding.create_slot_map(docs, map_dir, shards=4)
    unchanged, scaled_up, scaled_down = (
        sharding.rebalance(docs, map_dir, num_shards) for num_shards in (None, 5, 3)
    )

    assert unchanged.owners == initial.owners
    assert {
        new
        for old, new in zip(initial.owners, scaled_up.owners, strict=True)
        if old != new
    } == {4}
    assert {
        old
        for old, new in zip(scaled_up.owners, scaled_down.owners, strict=True)
        if old != new
    } == {3, 4}
    assert all(
        max(sizes) < 1.02 * min(sizes)
        for sizes in (shard_sizes(docs, scaled_up), shard_sizes(docs, scaled_down))
    )
    assert [
        sharding.load_slot_map(spark, map_dir, version) for version in (1, 3, None)
    ] == [initial, scaled_up, scaled_down]
    with pytest.raises(FileExistsError):
        sharding.create_slot_map(docs, map_dir, shards=4)
    with pytest.raises(ValueError, match="not 0"):
        sharding.rebalance(docs, map_dir, 0)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_written_shards_match_input_rows(spark, tmp_path, rows):
    docs = make_docs_df(spark, rows)
    slot_map = sharding.create_slot_map(docs, f"{tmp_path}/map", shards=8)
    written_df = sharding.write_shards(docs, slot_map, f"{tmp_path}/data")
    assert collect_sorted_tuples(
        written_df.drop(*sharding.PLACEMENT_COLUMNS)
    ) == collect_sorted_tuples(docs.drop(*sharding.PLACEMENT_COLUMNS))
    assert len(set(collect_tuples(written_df.select("shard", "position")))) == len(rows)
