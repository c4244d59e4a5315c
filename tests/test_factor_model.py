from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.jobs import recommender
from shelfwise.operators import als, als_blocks, least_squares, tiles
from shelfwise.operators.als_blocks import Blocks
from shelfwise.operators.factors import (
    EXPLICIT_SETTINGS,
    FACTOR_SCHEMA,
    IMPLICIT_SETTINGS,
    PAIR_KEYS,
    AlsSettings,
    FactorModel,
    count_views_per_pair,
)
from shelfwise.operators.fold_in import fold_in_new_users
from shelfwise.operators.least_squares import solve_non_negative
from shelfwise.operators.ranking_quality import compare_with_popularity
from shelfwise.operators.recommendations import recommend_top_products
from shelfwise.sources.snapshots import SnapshotStore
from tests.builders import table, make_views_df
from tests.comparison import assert_same_rows, to_tuples, values

SMALL_GRID = (AlsSettings(2, 3, 0.5), AlsSettings(2, 3, 0.01))
MIN_ID = -(2**31)

parametrize_feedback_type = pytest.mark.parametrize(
    "settings", [EXPLICIT_SETTINGS, IMPLICIT_SETTINGS], ids=["explicit", "implicit"]
)


def generate_clustered_views() -> tuple[list[tuple], list[tuple]]:
    """Return training views and one held-out view per user.

    Each user's views are sampled from one of six clusters of ten products.
    """
    rng = random.Random(11)
    views, held_out = [], []
    for user in range(120):
        held_out_item, *train_items = rng.sample(
            range(user % 6 * 10, user % 6 * 10 + 10), 7
        )
        views += [(user, item) for item in [*train_items, train_items[0]]]
        held_out.append((user, held_out_item))
    return views, held_out


def factors_of(rows) -> dict[int, np.ndarray]:
    return {
        entity_id: np.array(features) for entity_id, features, *_ in to_tuples(rows)
    }


def assert_factor_is_optimal(
    factor, counts: Counter, fixed_factors: dict, settings: AlsSettings
) -> None:
    """Assert that the factor satisfies the KKT conditions of the non-negative ALS objective."""
    num_ratings = len(counts) if settings.implicit else counts.total()
    gradient = settings.regularization * num_ratings * factor
    for item, item_factor in fixed_factors.items():
        weight = (
            1 + settings.alpha * counts[item] if settings.implicit else counts[item]
        )
        gradient += weight * (factor @ item_factor - (item in counts)) * item_factor
    assert factor.min() >= 0
    assert np.abs(np.where(factor > 0, gradient, gradient.clip(max=0))).max() < 1e-3


def test_saved_model_is_reproducible_and_loads_in_another_job(spark, store, tmp_path):
    views = make_views_df(spark, generate_clustered_views()[0])
    recommender.train(store, views, seed=1)
    model = recommender.load_model(SnapshotStore(spark, str(tmp_path / "store")))
    assert model.settings == EXPLICIT_SETTINGS
    assert sorted(to_tuples(model.users)) == sorted(
        to_tuples(als.fit(views, seed=1).users)
    )
    assert sorted(to_tuples(model.users)) != sorted(
        to_tuples(als.fit(views, seed=2).users)
    )


def test_predictions_are_dot_products_and_skip_unknown_ids(spark):
    model = als.fit(make_views_df(spark, generate_clustered_views()[0]))
    users = factors_of(model.users)
    products = factors_of(model.products)
    test_df = make_views_df(spark, [(0, 59), (0, 59), (1, 2), (0, 999), (999, 0)])
    expected = [
        users[0] @ products[59],
        users[0] @ products[59],
        users[1] @ products[2],
    ]
    assert values(model.predict(test_df), "prediction", by="user_id") == pytest.approx(
        expected
    )
    rmse = np.sqrt(np.mean((1 - np.array(expected)) ** 2))
    assert_same_rows(model.error(count_views_per_pair(test_df)), [(3, rmse)])


def test_rmse_over_many_pairs_limits_factor_replication(spark, monkeypatch):
    weights = np.random.default_rng(6).random((2, 200, 4), np.float32)
    factor_dfs = (
        table(spark, FACTOR_SCHEMA, enumerate(matrix.tolist())) for matrix in weights
    )
    model = FactorModel(*factor_dfs, AlsSettings(4))
    counts = spark.range(202 * 202).selectExpr(
        "nullif(int(id % 202), 201) user_id", "int(id div 202) product_id", "2L views"
    )
    copy_count = spark.sparkContext.accumulator(0)
    predict_tile = tiles._predict_tile

    def predict_tile_spy(pairs, copies):
        copy_count.add(len(copies))
        return predict_tile(pairs, copies)

    monkeypatch.setattr(tiles, "_predict_tile", predict_tile_spy)
    rmse = np.sqrt(np.mean((1 - weights[0].astype(float) @ weights[1].T) ** 2))
    assert_same_rows(model.error(counts), [(2 * 200 * 200, rmse)])
    assert (
        400
        <= copy_count.value
        <= 400 * (spark.sparkContext.defaultParallelism**0.5 + 1)
    )
    assert_same_rows(model.error(counts.filter("user_id = 200")), [(0, None)])


def test_lowest_error_candidate_is_refitted_on_all_views(spark, store):
    views = make_views_df(spark, generate_clustered_views()[0])
    tuning = recommender.train_best_model(store, views, SMALL_GRID)
    assert tuning == als.tune(views, SMALL_GRID)
    assert tuning.errors[SMALL_GRID[1]] < 0.1 < tuning.errors[SMALL_GRID[0]]
    model = recommender.load_model(store)
    assert (model.settings, model.users.count()) == (SMALL_GRID[1], 120)
    assert values(
        store.read(recommender.CANDIDATES_TABLE), "is_best", by="candidate"
    ) == [False, True]


def test_empty_views_produce_no_recommendations(spark):
    empty_df = make_views_df(spark, [])
    assert recommend_top_products(
        als.fit(empty_df, als.tune(empty_df, SMALL_GRID).best)
    ).isEmpty()


@parametrize_feedback_type
def test_splitting_hot_keys_across_blocks_does_not_change_model(spark, settings):
    hot_user, hot_product = 500, 900
    pairs = [
        *generate_clustered_views()[0],
        *((user, hot_product) for user in range(120)),
        *((hot_user, item) for item in range(60)),
        *[(hot_user, hot_product)] * 500,
        (MIN_ID, MIN_ID + 1),
    ]
    views = make_views_df(spark, pairs)
    settings = replace(settings, iterations=3)
    blocks = Blocks.of(count_views_per_pair(views), pairs_per_block=120)
    for side in PAIR_KEYS:
        assert (
            max(values(blocks.pairs.groupBy(side, f"{side}_block").count(), "count"))
            <= 40
        )

    split_model = als.fit(views, settings, pairs_per_block=120)
    baseline = als.fit(views, settings)
    for actual, expected in (
        (split_model.users, baseline.users),
        (split_model.products, baseline.products),
    ):
        assert values(actual, "id") == values(expected, "id")
        weights = [
            values(factors, "features", by="id") for factors in (actual, expected)
        ]
        assert np.allclose(*weights, atol=1e-5)
    counts = Counter(item for user, item in pairs if user == hot_user)
    assert_factor_is_optimal(
        factors_of(split_model.users)[hot_user],
        counts,
        factors_of(split_model.products),
        settings,
    )


def test_factors_are_sent_to_blocks_in_compact_lossless_batches():
    factors = (0.3 + 1e-3 * np.random.default_rng(1).random((3000, 10))).astype(
        np.float32
    )
    factors[0, :2] = 0, 1e-40
    ids = np.arange(MIN_ID, MIN_ID + len(factors), dtype=np.int32)
    routes = [[i % 3, 3] for i in range(len(factors))]
    solved = als_blocks._rows(
        als_blocks._SOLVED_SCHEMA, id=ids, features=list(factors), routes=routes
    )
    solver = als_blocks._Solver((EXPLICIT_SETTINGS,), blocks=4)
    sent = pa.Table.from_batches(solver.send([solved]))
    assert sent["target"].to_pylist() == [0, 1, 2, 3]
    assert sent.nbytes < 1.5 * factors.nbytes
    for target, row_slice in ((1, slice(1, None, 3)), (3, slice(None))):
        received_ids, weights, _ = solver._received(sent.slice(target, 1))
        assert np.array_equal(received_ids, ids[row_slice]) and np.array_equal(
            weights, factors[row_slice]
        )


@pytest.mark.parametrize("blocks", [5, 12, 48])
def test_high_rank_factors_are_written_at_most_twice_and_filtered_per_block(blocks):
    rng = np.random.default_rng(2)
    factors = rng.random((500, 50), np.float32)
    ids = np.arange(500, dtype=np.int32)
    routing_mask = rng.random((500, blocks)) < 0.8
    routes = [np.flatnonzero(row).tolist() for row in routing_mask]
    solved = als_blocks._rows(
        als_blocks._SOLVED_SCHEMA, id=ids, features=list(factors), routes=routes
    )
    blocks_per_group = als_blocks._choose_blocks_per_group(blocks, 50)
    [sent] = als_blocks._Solver((AlsSettings(50),), blocks, blocks_per_group).send(
        [solved.slice(100)]
    )
    assert sent.nbytes < 2 * factors[100:].nbytes
    for block, block_mask in enumerate(routing_mask.T & (ids >= 100)):
        received = als_blocks._ReceivedFactors(50)
        received.add(sent.slice(block // blocks_per_group, 1), block % blocks_per_group)
        received_ids, weights = received.kept()
        assert np.array_equal(received_ids, ids[block_mask]) and np.array_equal(
            weights, factors[block_mask]
        )


@parametrize_feedback_type
def test_low_rank_factor_replication_does_not_grow_with_block_count(settings):
    factors = np.random.default_rng(9).random((500, settings.rank), np.float32)
    ids = np.arange(len(factors), dtype=np.int32)
    for num_blocks in (12, 24, 48):
        routes = [list(range(num_blocks))] * len(ids)
        solved = als_blocks._rows(
            als_blocks._SOLVED_SCHEMA, id=ids, features=list(factors), routes=routes
        )
        blocks_per_group = als_blocks._choose_blocks_per_group(
            num_blocks, settings.rank
        )
        solver = als_blocks._Solver((settings,), num_blocks, blocks_per_group)
        sent = pa.Table.from_batches(solver.send([solved]))
        assert sum(sent["size"].drop_null().to_pylist()) == 2 * len(ids)


def test_grouped_blocks_fit_same_models_and_score_all_known_held_out_views(spark):
    hot_pairs = [
        *((user, 900) for user in range(120)),
        *((500, item) for item in range(50)),
    ]
    train_counts = Counter([*generate_clustered_views()[0], *hot_pairs])
    unknown_pairs = [(0, 999), (500, 999), (999, 0), (998, 998)]
    held_out_counts = Counter(
        [
            *generate_clustered_views()[1],
            *hot_pairs[::7],
            *unknown_pairs,
            *[(500, 55), (3, 55)] * 3,
        ]
    )
    rows = [
        (*pair, train_counts[pair], held_out_counts[pair])
        for pair in train_counts | held_out_counts
    ]
    counts = table(
        spark, "user_id int, product_id int, views long, held_out long", rows
    )
    candidates = [AlsSettings(40, 2, 0.01), AlsSettings(3, 2, implicit=True)]
    grouped = Blocks.of(counts, pairs_per_block=160)
    assert (grouped.count, grouped.split_sides) == (7, set(PAIR_KEYS))

    [factor_dfs] = grouped.sweeps(candidates, [2], als.SEED)
    [baseline_dfs] = Blocks.of(counts.filter("views > 0").drop("held_out")).sweeps(
        candidates, [2], als.SEED
    )
    users, products = map(factors_of, factor_dfs)
    for actual, expected in zip((users, products), map(factors_of, baseline_dfs)):
        assert actual.keys() == expected.keys()
        assert all(
            np.allclose(actual[entity_id], expected[entity_id], atol=1e-5)
            for entity_id in actual
        )

    known_pairs = [
        pair for pair in held_out_counts.elements() if pair not in unknown_pairs
    ]
    terms = np.array([users[user] * products[item] for user, item in known_pairs])
    expected_errors = [
        np.sqrt(np.mean((1 - part.sum(axis=1)) ** 2)) for part in np.hsplit(terms, [40])
    ]
    num_scored, errors = grouped.held_out_errors(candidates, *factor_dfs)
    assert num_scored == len(known_pairs) and list(errors.values()) == pytest.approx(
        expected_errors, rel=1e-12
    )


def test_blocks_are_sized_by_distinct_neighbor_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(als_blocks, "_WEIGHTS_PER_BLOCK", 120 * 100)
    dense = spark.range(10_000).selectExpr("id % 100 user_id", "id div 100 product_id")
    sparse = spark.range(10_000).selectExpr("id user_id", "id product_id")
    assert Blocks.of(dense, weights=120).count <= cores
    assert Blocks.of(sparse, weights=120).count >= 100


@pytest.mark.parametrize("spread", [0.01, 1], ids=["free", "bound"])
def test_solve_from_factors_matches_normal_equations(spread):
    rng = np.random.default_rng(4)
    settings = AlsSettings(50, regularization=0.01)
    fixed_factors = (1 - spread * rng.random((200, 16, 50), np.float32)) ** 8
    views = rng.integers(3, size=(200, 16)) + (np.arange(16) == 0)
    expected = least_squares.solve(
        least_squares.sums(fixed_factors, views, settings), None, settings
    )
    assert (expected.min() == 0) == (spread == 1)
    assert np.allclose(
        least_squares.solve_from_factors(fixed_factors, views, None, settings),
        expected,
        1e-6,
    )


def test_hot_key_adds_no_materialization_per_iteration(spark, monkeypatch):
    views = make_views_df(
        spark, [*generate_clustered_views()[0], *((user, 900) for user in range(120))]
    )
    blocks = Blocks.of(count_views_per_pair(views), pairs_per_block=440)
    assert blocks.split_sides == {"product_id"}
    materialized_dfs = []
    materialize = als_blocks.materialize

    def materialize_spy(rows):
        materialized_dfs.append(rows)
        return materialize(rows)

    monkeypatch.setattr(als_blocks, "materialize", materialize_spy)
    [(users, products)] = blocks.sweeps([IMPLICIT_SETTINGS], [3], als.SEED)
    assert (users.count(), products.count()) == (120, 61)
    assert len(materialized_dfs) <= 5


def test_tuning_does_not_materialize_factors_after_last_iteration(spark, monkeypatch):
    columns = set()
    materialize = als_blocks.materialize

    def materialize_spy(rows):
        columns.update(rows.columns)
        return materialize(rows)

    views = make_views_df(spark, generate_clustered_views()[0])
    longer_run_errors = als.tune(views, (*SMALL_GRID, AlsSettings(2, 4))).errors
    monkeypatch.setattr(als_blocks, "materialize", materialize_spy)
    assert als.tune(views, SMALL_GRID).errors == {
        settings: longer_run_errors[settings] for settings in SMALL_GRID
    }
    assert "squares" in columns and "features" not in columns


def test_candidate_error_is_independent_of_partitioning_and_other_candidates(spark):
    views = make_views_df(spark, generate_clustered_views()[0])
    extra_candidates = AlsSettings(3, 4), replace(IMPLICIT_SETTINGS, iterations=1)
    baseline = als.tune(views.repartition(1), SMALL_GRID)
    combined = als.tune(views.repartition(7), (*extra_candidates, *SMALL_GRID))
    assert (
        replace(
            combined,
            errors={settings: combined.errors[settings] for settings in SMALL_GRID},
        )
        == baseline
    )


def test_solver_is_exact_on_nearly_singular_systems():
    rng = np.random.default_rng(3)
    fixed_factors = rng.normal(size=(300, 8, 20))
    targets = rng.normal(size=(300, 20))
    matrices = fixed_factors.mT @ fixed_factors + 1e-3 * np.eye(20)
    solutions = solve_non_negative(matrices, targets)
    gradients = (matrices @ solutions[..., None])[..., 0] - targets
    assert (
        solutions.min() == 0
        and gradients.min() > -1e-7
        and np.abs(gradients[solutions > 0]).max() < 1e-7
    )


@parametrize_feedback_type
def test_fold_in_fits_optimal_new_user_factors_from_known_products(spark, settings):
    model = als.fit(
        make_views_df(spark, generate_clustered_views()[0]),
        replace(settings, iterations=3),
    )
    known_items = [1, 1, 1, 2, 35]
    new_views = [
        (user, item) for user in (700, 701) for item in [*known_items, 999]
    ] + [(702, 999), (0, 1)]
    new_users = fold_in_new_users(model, make_views_df(spark, new_views))
    assert_same_rows(new_users.drop("features"), [(700, 5), (701, 5)])
    for factor in factors_of(new_users).values():
        assert_factor_is_optimal(
            factor, Counter(known_items), factors_of(model.products), model.settings
        )


def test_implicit_als_beats_popularity_baseline_on_held_out_views(spark):
    views, held_out = (
        make_views_df(spark, pairs) for pairs in generate_clustered_views()
    )
    report = compare_with_popularity(als.fit(views, IMPLICIT_SETTINGS), views, held_out)
    als_metrics, baseline_metrics = report.orderBy("method").collect()
    assert als_metrics.users == baseline_metrics.users == 120
    assert als_metrics.hit_rate > 0.9
    assert baseline_metrics.hit_rate < 0.3
