from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    empty_corpus,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)
from tests.support.frames import sort_rows, values
from tillhouse.llm import sharding
from tillhouse.llm.min_cost_flow import FlowNetwork
from tillhouse.llm.sharding import ShardedCorpus, Transfer, plan_transfers

TEXTS = [generate_text(seed, 5 + seed % 40) for seed in range(1500)]


def get_shard_layout(corpus: ShardedCorpus) -> dict[int, list[int]]:
    """Return each shard's document IDs in slot order, asserting no missing documents or slot gaps."""
    layout = defaultdict(list)
    for shard, slot, doc_id, text in values(
        corpus.read(), "shard", "slot", "doc_id", "text"
    ):
        assert slot == len(layout[shard]) and text == TEXTS[doc_id]
        layout[shard].append(doc_id)
    assert sorted(sum(layout.values(), [])) == list(range(len(TEXTS)))
    return layout


def total_size(doc_ids) -> int:
    return sum(len(TEXTS[doc_id]) + 1 for doc_id in doc_ids)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=25, max_size=25))
def test_min_cost_flow_matches_brute_force_assignment_cost(costs):
    network = FlowNetwork()
    for i in range(5):
        network.connect("source", i, 1)
        network.connect(5 + i, "sink", 1)
        for j in range(5):
            network.connect(i, 5 + j, 1, costs[5 * i + j])
    routes = network.cheapest_routes("source", "sink")
    min_cost = min(
        sum(costs[5 * a + b] for a, b in enumerate(assignment))
        for assignment in permutations(range(5))
    )
    assert (
        len(routes) == 5
        and sum(costs[5 * a + b - 5] for (a, b), _ in routes) == min_cost
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 99), min_size=1, max_size=9),
    st.integers(1, 9),
    st.integers(1, 3),
)
def test_transfers_only_bytes_above_capacity(initial_sizes, shard_count, zone_count):
    sizes = Counter(dict(enumerate(initial_sizes)))
    capacity = -(-sum(initial_sizes) // shard_count)
    capacities = Counter(dict.fromkeys(range(shard_count), capacity))
    zones = {shard: str(shard % zone_count) for shard in range(9)}
    transfers = plan_transfers(sizes, capacities, zones)
    assert sum(transfer.size for transfer in transfers) == (sizes - capacities).total()
    for source, target, size in transfers:
        sizes.update({source: -size, target: size})
    assert sizes <= capacities


def test_prefers_same_zone_transfers():
    zones = {0: "east", 1: "west", 2: "west", 3: "east"}
    transfers = plan_transfers({0: 20, 1: 20}, dict.fromkeys(range(4), 10), zones)
    assert sorted(transfers) == [Transfer(0, 3, 10), Transfer(1, 2, 10)]


def test_resharding_preserves_documents_and_limits_data_movement(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "BLOCKS_PER_SHARD", 150)
    corpus_from_texts(TEXTS).repartition(3).write.parquet(str(tmp_path / "the docs"))
    three_shards = ShardedCorpus.of_table(spark, str(tmp_path / "the docs"))
    four_shards = three_shards.reshard([1] * 4, str(tmp_path / "four"))
    before = get_shard_layout(three_shards)
    after = get_shard_layout(four_shards)
    total = total_size(range(len(TEXTS)))
    assert [total_size(ids) for ids in after.values()] == pytest.approx(
        [total / 4] * 4, rel=0.02
    )
    assert all(after[shard] == before[shard][: len(after[shard])] for shard in before)

    four_shards.reshard([3, 1], str(tmp_path / "two"))
    two_shards = ShardedCorpus.open(spark, str(tmp_path / "two"))
    sizes = [total_size(ids) for ids in get_shard_layout(two_shards).values()]
    assert sizes == pytest.approx([total * 0.75, total * 0.25], rel=0.02)
    assert {file for file in four_shards.files if file.shard == 0} <= set(
        two_shards.files
    )
    assert values(two_shards.read(1).select("shard").distinct()) == [1]
    assert (
        two_shards.reshard([3, 1], str(tmp_path / "same"), slack=0.05).files
        == two_shards.files
    )


def test_resharding_preserves_edge_case_rows(spark, tmp_path):
    edge_case_corpus().write.parquet(str(tmp_path / "docs"))
    corpus = ShardedCorpus.of_table(spark, str(tmp_path / "docs"))
    result = corpus.reshard([1] * 8, str(tmp_path / "new")).read()
    assert values(result, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert_preserves_columns(result, "shard", "slot")


def test_empty_table_produces_empty_shards(spark, tmp_path):
    empty_corpus().write.parquet(str(tmp_path / "docs"))
    corpus = ShardedCorpus.of_table(spark, str(tmp_path / "docs"))
    assert (
        values(corpus.reshard([1, 1], str(tmp_path / "new")).read(), "shard", "slot")
        == []
    )
