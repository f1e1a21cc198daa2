"""Test Pfair scheduling and weighted source mixing."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from salesflow.llm.mixing import (
    OTHERS,
    select_ordered_mixture,
    mix_sources,
    build_pfair_schedule,
    source_mixture,
    compute_temperature_weights,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    clashing_columns_preserved,
    make_skewed_id_documents,
    get_test_data_dir,
    with_clashing_columns,
)
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    settings,
    collect_tuples,
)


def make_corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [
        (i, f"text {i}", "en", source, 1 + i % 9) for i, source in enumerate(sources)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def compute_max_lag(schedule, weights):
    slot_counts, max_lag = Counter(), 0
    for n_slots, source in enumerate(schedule, 1):
        slot_counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(slot_counts[name] - n_slots * weight)
                for name, weight in weights.items()
            ),
        )
    return max_lag


def get_sources_by_slot(rows):
    assignments = sorted(
        {(row["slot"], row["source"]) for row in rows if row["in_mixture"]}
    )
    assert [slot for slot, _ in assignments] == list(range(len(assignments)))
    return [source for _, source in assignments]


@pytest.mark.parametrize("seed", range(10))
def test_schedule_lag_stays_below_one_block(seed):
    rng = random.Random(seed)
    shares = [rng.choice([1, 2, 7, 30, 200]) for _ in range(1 + seed)]
    source_by_slot = {
        slot: source
        for source, slots in enumerate(build_pfair_schedule(shares))
        for slot in slots
    }
    weights = {source: share / sum(shares) for source, share in enumerate(shares)}
    assert (
        compute_max_lag(
            [source_by_slot[slot] for slot in range(sum(shares))] * 2, weights
        )
        < 1
    )


def test_schedule_matches_hand_computed_period():
    assert build_pfair_schedule([3, 2, 1]) == [[0, 2, 4], [1, 3], [5]]


def test_mixture_ends_when_a_source_is_exhausted(spark):
    docs = make_corpus(spark, {"web": 600, "books": 60, "code": 200, "spam": 5})
    weights = {"web": 0.5, "books": 0.3, "code": 0.2}
    mixed_df = mix_sources(docs, weights)
    rows = collect_dicts(mixed_df)
    assert sorted(row["doc_id"] for row in rows) == list(range(865))
    assert compute_max_lag(get_sources_by_slot(rows), weights) < 1
    selected_counts = Counter(row["source"] for row in rows if row["in_mixture"])
    assert selected_counts == {"web": 104, "books": 60, "code": 40}
    assert {row["source"] for row in rows if row["slot"] is None} == {"spam"}
    assert all(
        row["release"] <= row["slot"] < row["deadline"] for row in rows if row["slot"]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_rows = collect_tuples(mix_sources(docs.coalesce(1), weights))
    assert_rows_equal(mixed_df, single_partition_rows)


def test_small_sources_are_upsampled_to_fill_slot_budget(spark):
    docs = make_corpus(spark, {"web": 500, "books": 30})
    rows = collect_dicts(mix_sources(docs, {"web": 3, "books": 1}, slots=100))
    assert compute_max_lag(get_sources_by_slot(rows), {"web": 0.75, "books": 0.25}) < 1
    selected_counts = Counter(
        (row["source"], row["epoch"]) for row in rows if row["in_mixture"]
    )
    assert selected_counts == {("web", 0): 300, ("books", 3): 10} | {
        ("books", n): 30 for n in range(3)
    }


def test_blocks_support_custom_size_column(spark):
    docs = make_corpus(spark, {"web": 500, "books": 100})
    weights = {"web": 2, "books": 1}
    mixed_df = mix_sources(docs, weights, block_size=30, size=col("n_chars"), slots=30)
    char_counts = dict(
        collect_tuples(mixed_df.filter("in_mixture").groupBy("source").sum("n_chars"))
    )
    assert 600 <= char_counts["web"] < 609 and 300 <= char_counts["books"] < 309


def test_only_null_sources_are_grouped_as_others(spark):
    docs = make_corpus(spark, {"web": 400, "books": 98, "rare": 1, None: 1})
    expected = {"web": 20, "books": 98**0.5, "rare": 1, OTHERS: 1}
    assert dict(collect_tuples(compute_temperature_weights(docs))) == expected


def test_many_small_sources_keep_their_weights_under_skew(spark):
    source_sizes = {"hot": 3000} | {f"small{n}": 16 + n % 9 for n in range(300)}
    docs = make_corpus(spark, source_sizes)
    rows = collect_dicts(mix_sources(docs, compute_temperature_weights(docs)))
    total = sum(size**0.5 for size in source_sizes.values())
    weights = {row["source"]: row["target_weight"] for row in rows}
    assert weights == pytest.approx(
        {name: n**0.5 / total for name, n in source_sizes.items()}, rel=0.01
    )
    assert compute_max_lag(get_sources_by_slot(rows), weights) < 1
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert (
        len({(row["slot"], row["place"]) for row in rows})
        == len(rows)
        == sum(source_sizes.values())
    )
    assert {row["source"] for row in rows if row["in_mixture"]} == set(source_sizes)


def test_period_grows_to_fit_smallest_weight(spark):
    mixed_df = mix_sources(
        make_corpus(spark, {"web": 8, "rare": 8}), {"web": 49_999, "rare": 1}
    )
    weights = dict(collect_tuples(mixed_df.select("source", "target_weight")))
    assert weights == pytest.approx({"web": 0.99998, "rare": 0.00002})


@pytest.mark.parametrize("weight", [-1, float("inf"), float("nan")])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError):
        mix_sources(make_corpus(spark, {"web": 1}), {"web": weight})


def test_edge_case_rows_are_preserved_and_interleaved(spark):
    rows = [(1, "same", None, "a", None)] * 2
    rows += [(None, None, None, None, 0), (2, "x" * 10**6, "", "b", 1)]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).selectExpr(
        "*", "7 AS slot"
    )
    mixed_df = select_ordered_mixture(docs, {"a": 1, OTHERS: 1}, block_size=1)
    assert [row["source"] == "a" for row in collect_dicts(mixed_df)] == [
        True,
        False,
        True,
        False,
    ]
    assert_rows_equal(mixed_df, collect_tuples(docs))
    assert clashing_columns_preserved(collect_dicts(mix_sources(docs, {"a": 1})))


def test_schedule_for_skewed_ids_is_independent_of_partitioning(spark):
    docs = make_skewed_id_documents(spark)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_rows = collect_tuples(mix_sources(docs, {"web": 1}))
    assert_rows_equal(mix_sources(docs, {"web": 1}), single_partition_rows)


def test_stored_documents(spark):
    rows = collect_dicts(source_mixture(spark, get_test_data_dir()))
    weights = {row["source"]: row["target_weight"] for row in rows}
    assert len(rows) == 1000 and compute_max_lag(get_sources_by_slot(rows), weights) < 1


def test_empty_input(spark):
    docs = make_corpus(spark, {})
    assert mix_sources(docs, compute_temperature_weights(docs)).isEmpty()
    assert mix_sources(docs, {"web": 1}, slots=5).isEmpty()
