from __future__ import annotations

import hashlib
from datetime import datetime
from functools import reduce
from itertools import pairwise, permutations
from random import Random

import pytest
from pyspark.sql.functions import collect_list, desc, explode, lit, sequence, sort_array

from tests.support.frames import configured, create_df, sort_rows, values
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import latest_at_cutoffs, latest_per_key
from tillhouse.operators.frames import insert_columns_after, top_rows
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import KeySet
from tillhouse.operators.masking import mask_columns
from tillhouse.operators.median import exact_median
from tillhouse.operators.timeline import SLICE, Timeline, find_hot_keys
from tillhouse.operators.upsert import upsert


class TestLatest:
    def test_breaks_ties_by_next_column_and_removes_duplicates(self):
        rows = [
            (1, 2, 1, "tied"),
            (1, 2, 2, "won"),
            (1, 2, 2, "won"),
            (1, 1, 9, "late"),
        ]
        df = create_df(
            "id int, changed int, landed int, note string", [*rows, (2, 0, 0, None)]
        )
        latest_df = latest_per_key(df, ["id"], ["changed", "landed"])
        assert values(latest_df, "id", "note") == [(1, "won"), (2, None)]

    def test_latest_at_cutoffs_matches_separate_scan_per_cutoff(self):
        rng = Random(2)
        rows = [
            (key, rng.randrange(4), datetime(2025, 1, day))
            for key in range(30)
            for day in rng.sample(range(1, 12), rng.randint(1, 6))
        ]
        cutoffs = [datetime(2025, 1, day) for day in (2, 3, 6, 9)]
        expected = [
            (index, *max(visible_rows))
            for index, cutoff in enumerate(cutoffs)
            for key in range(30)
            if (
                visible_rows := [
                    row for row in rows if row[0] == key and row[2] <= cutoff
                ]
            )
        ]

        df = create_df("id int, changed int, landed timestamp_ntz", rows + rows[:20])
        latest_df = latest_at_cutoffs(
            df, "id", ["changed", "landed"], "landed", cutoffs
        )
        cutoff_index = explode(sequence("first_cutoff", "last_cutoff"))
        assert (
            sort_rows(latest_df.select(cutoff_index, *df.columns).collect()) == expected
        )


class TestUpsert:
    SCHEMA = "id int, version int, note string"

    def test_inserts_new_keys_overwrites_with_nulls_and_keeps_unmatched_rows(self):
        existing_df = create_df(self.SCHEMA, [(1, 1, "kept"), (2, 1, "replaced")])
        incoming_df = create_df(self.SCHEMA, [(2, 0, None), (3, 1, "new")])
        merged_df = upsert(existing_df, incoming_df, "id")
        assert values(merged_df) == [(1, 1, "kept"), (2, 0, None), (3, 1, "new")]

    def test_versioned_upsert_is_order_independent_and_idempotent(self):
        batches = (
            [(1, 1, "a"), (2, 3, "z")],
            [(1, 2, "b")],
            [(2, 2, "y"), (3, 1, None)],
        )
        for permutation in permutations(batches):
            batch_dfs = [
                create_df(self.SCHEMA, batch)
                for batch in (*permutation, permutation[0])
            ]
            merged_df = reduce(
                lambda acc, batch_df: upsert(acc, batch_df, "id", ["version"]),
                batch_dfs,
            )
            assert values(merged_df) == [(1, 2, "b"), (2, 3, "z"), (3, 1, None)]

    def test_keeps_preserved_values_and_adds_new_columns(self):
        existing_df = create_df(self.SCHEMA, [(1, 1, "first"), (2, 1, "other")])
        incoming_df = create_df(
            f"{self.SCHEMA}, extra int", [(1, 2, "second", 5), (3, 1, "third", 6)]
        )
        merged_df = upsert(existing_df, incoming_df, "id", preserve=["note"])
        assert values(merged_df) == [
            (1, 2, "first", 5),
            (2, 1, "other", None),
            (3, 1, "third", 6),
        ]


class TestJoins:
    def test_lookup_matches_int_and_bigint_join_keys(self):
        df = create_df("id int", [(1,), (1,), (2,), (None,)])
        lookup_df = create_df(
            "id bigint, name string", [(1, "one"), (2**40, "huge"), (None, "none")]
        )
        joined_df = lookup(df, lookup_df, "id")
        assert values(joined_df) == [(None, None), (1, "one"), (1, "one"), (2, None)]

    @pytest.mark.parametrize("limit", [0, 3])
    def test_key_set_splits_rows_without_fan_out(self, limit, monkeypatch):
        monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", limit)
        df = create_df(
            "note string, id int", [("a", 1), ("a", 1), ("b", 2), ("c", None)]
        )
        keys = KeySet(create_df("id int", [(1,), (1,), (None,)]))
        assert values(keys.rows_in(df)) == [("a", 1), ("a", 1)]
        assert values(keys.other_rows_in(df)) == [("b", 2), ("c", None)]

    def test_empty_key_set_matches_no_rows(self):
        df = create_df("day date", [("0001-01-01",), ("2025-01-01",)])
        assert values(KeySet(df.limit(0)).other_rows_in(df)) == values(df)
        assert KeySet(df.limit(0)).rows_in(df).isEmpty()

    def test_key_range_bounds_are_inclusive(self):
        df = create_df("day date", [("1582-10-10",), ("2025-01-01",)])
        assert values(KeySet(df).rows_in(df)) == values(df)


class TestTimeline:
    def test_only_frequent_keys_are_hot(self, monkeypatch):
        monkeypatch.setattr("tillhouse.operators.timeline.HOT_KEY_ROWS", 5)
        df = create_df(
            "id string", [("a",)] * 5 + [("b",)] * 9 + [("c",)] + [(None,)] * 9
        )
        assert find_hot_keys(df, "id") == ["b", "a"]

    @pytest.mark.parametrize("hot", [(), (1, 2)])
    def test_window_functions_match_sequential_reference(self, hot):
        rng = Random(3)
        rows, expected = [], []
        for key, row_count in ((1, 200), (2, 40), (3, 5), (4, 1)):
            seen_values = []
            for index in range(row_count):
                value = rng.randrange(100) if rng.random() < 0.03 else None
                previous_max = max(seen_values, default=None)
                seen_values += [] if value is None else [value]
                rows.append((key, index, value))
                lag_and_lead = (
                    index - 1 if index else None,
                    index + 1 if index + 1 < row_count else None,
                )
                last_non_null = seen_values[-1] if seen_values else None
                expected.append(
                    (key, index, index + 1, *lag_and_lead, previous_max, last_non_null)
                )

        timeline = Timeline("id", ["at"], hot)
        with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            df = timeline.cut(
                create_df("id int, at int, value int", rng.sample(rows, len(rows)))
            )
        if hot:
            assert max(values(df.groupBy(SLICE).count(), "count")) < 60
        df = timeline.with_max_before(df, "greatest", "value")
        df = timeline.with_position(timeline.fill_forward(df, "value"), "position")
        df = timeline.with_next(
            timeline.with_previous(df, "before", ["at"]), "after", ["at"]
        )
        columns = ("id", "at", "position", "before.at", "after.at", "greatest", "value")
        assert values(df, *columns) == expected


def test_exact_median_returns_lower_middle_value():
    rng = Random(4)
    groups = {
        "wide": [rng.randint(-(10**9), 10**9) for _ in range(400)],
        "within one bin": [rng.randint(10**7, 10**7 + 50) for _ in range(301)],
        "all equal": [0] * 50,
        "two": [-5, 3],
        "one": [7],
    }
    rows = [
        (name, value)
        for name, group_values in groups.items()
        for value in (*group_values, None)
    ]
    df = create_df("name string, value bigint", [*rows, ("only null", None)])
    assert dict(values(exact_median(df, ["name"], "value"))) == {
        name: sorted(group_values)[(len(group_values) - 1) // 2]
        for name, group_values in groups.items()
    }


def test_connected_components_match_set_union_reference():
    rng = Random(5)
    chain_edges = pairwise(range(300))
    star_edges = ((1000, leaf) for leaf in range(1001, 1200))
    random_edges = (
        (rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(110)
    )
    edges = [*chain_edges, *star_edges, *random_edges, (5000, 5000), (1, 0), (0, 1)]
    expected: list[set[int]] = []
    for edge in map(set, edges):
        merged = edge.union(*(component for component in expected if component & edge))
        expected = [
            *(component for component in expected if not component & edge),
            merged,
        ]

    labels_df = connected_components(create_df("a bigint, b bigint", edges))
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == sorted(map(sorted, expected))


def test_empty_graph_has_no_components():
    assert connected_components(create_df("a bigint, b bigint", [])).isEmpty()


@pytest.mark.parametrize("salt", ["", "pepper"])
def test_masking_hashes_any_type_keeps_nulls_and_ignores_missing_columns(salt):
    def hash_with_salt(value: str) -> str:
        return hashlib.sha256((salt + value).encode()).hexdigest()

    df = create_df("id int, email string, pin int", [(1, "", 42), (2, None, None)])
    masked_df = mask_columns(df, ["email", "pin", "absent"], salt)
    assert values(masked_df) == [
        (1, hash_with_salt(""), hash_with_salt("42")),
        (2, None, None),
    ]


def test_top_rows_are_numbered_in_order():
    df = create_df("score int", [(1,), (None,), (3,), (2,)])
    assert values(top_rows(df, [desc("score")], 2)) == [(1, 3), (2, 2)]


def test_columns_are_inserted_after_anchor_or_appended_if_anchor_is_missing():
    df = insert_columns_after(
        create_df("a int, b int", []), a=lit(1).alias("x"), gone=lit(2).alias("y")
    )
    assert df.columns == ["a", "x", "b", "y"]
