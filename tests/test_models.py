"""Tests that evaluate the fitted models against brute-force search or held-out data."""

from collections import Counter, defaultdict
from datetime import date
from functools import cache
from itertools import product
from statistics import median
from unittest.mock import patch

import numpy as np
import pytest

from lotbook import Ledgers
from lotbook.models import demand
from lotbook.models.least_squares import fit_non_negative, solve_non_negative
from lotbook.queries import models
from tests.bookkeeper import ReferenceBookkeeper
from tests.example import example_tables
from tests.plain_text import to_money
from tests.support import make_df, read_tables, records, sorted_tuples, write_tables


@pytest.fixture(scope="module")
def keeper(sample_dir):
    return ReferenceBookkeeper(read_tables(sample_dir))


def expected_sales_lines(bookkeeper):
    return [line for line in bookkeeper.books["unpivot_sales"] if line["qty"] > 0]


def brute_force_min_error(matrix, target):
    errors = []
    for feature_mask in product([False, True], repeat=matrix.shape[1]):
        columns = matrix[:, list(feature_mask)]
        coefs = np.linalg.lstsq(columns, target, rcond=None)[0]
        errors += [np.sum((columns @ coefs - target) ** 2)] if all(coefs >= 0) else []
    return min(errors)


def sparse_rows(spark, matrix, target):
    rows = [(y, np.flatnonzero(x), x[x != 0]) for x, y in zip(matrix, target)]
    return make_df(
        spark, "target double, feature array<long>, value array<double>", rows
    ).coalesce(2)


@pytest.mark.parametrize("rows", [2, 5, 40])
def test_solver_finds_optimal_non_negative_fit(rows):
    rng = np.random.default_rng(rows)
    for _ in range(40):
        matrix = rng.integers(0, 3, (rows, 6)) * 10.0 ** rng.integers(-2, 4, 6)
        matrix[:, 5] = matrix[:, 0] * 2
        target = rng.normal(3, 5, rows)
        coefs = solve_non_negative(matrix.T @ matrix, matrix.T @ target)
        assert all(coefs >= 0)
        assert (
            np.sum((matrix @ coefs - target) ** 2)
            <= brute_force_min_error(matrix, target) + 1e-6
        )


def test_blockwise_fit_converges_to_optimum(spark):
    rng = np.random.default_rng(0)
    matrix = rng.binomial(2, 0.06, (300, 5)).astype(float)
    target = matrix @ [3, -2, 8, 1, 5] + rng.normal(0, 0.5, 300)
    coefs = fit_non_negative(sparse_rows(spark, matrix, target), 5, block_features=3)
    error = np.sum((matrix @ coefs - target) ** 2)
    assert error == pytest.approx(brute_force_min_error(matrix, target))


def test_reweighted_fit_is_robust_to_outliers(spark):
    matrix = np.random.default_rng(1).integers(0, 4, (200, 2)).astype(float)
    target = matrix @ [4, 9]
    target[:4] *= 100
    coefs = fit_non_negative(sparse_rows(spark, matrix, target), 2, reweightings=2)
    assert coefs == pytest.approx([4, 9], rel=0.02)


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_implied_prices_satisfy_optimality_conditions(spark, request, folder):
    folder = request.getfixturevalue(folder)
    baskets, revenue = defaultdict(Counter), {}
    for line in expected_sales_lines(ReferenceBookkeeper(read_tables(folder))):
        if to_money(line["total_sales"]) is not None:
            baskets[line["row_no"]][line["subcategory"]] += line["qty"]
            revenue[line["row_no"]] = float(to_money(line["total_sales"]))
    subcategories, qty, event_counts, prices = zip(
        *sorted_tuples(models.implied_selling_prices(spark, folder))
    )
    matrix = np.array(
        [[float(basket[name]) for name in subcategories] for basket in baskets.values()]
    )
    assert set(subcategories) == set().union(*baskets.values())
    assert (list(qty), list(event_counts)) == (
        matrix.sum(0).tolist(),
        (matrix > 0).sum(0).tolist(),
    )
    gradient = matrix.T @ (matrix @ prices - list(revenue.values()))
    assert (
        min(prices) >= 0
        and min(gradient) > -1e-6
        and max(abs(gradient * prices)) < 1e-6
    )


def test_revenue_model_beats_median_baseline_on_held_out_events(
    spark, sample_dir, keeper
):
    events = {row["row_no"]: row for row in keeper.books["event_ledger"]}
    revenue = {
        row_no: to_money(event["total_sales"]) for row_no, event in events.items()
    }
    train_ids = [
        row_no
        for row_no, event in events.items()
        if event["sales_date"] <= date(2026, 6, 30)
    ]
    train_revenue = {
        row_no: revenue[row_no] for row_no in train_ids if revenue[row_no] is not None
    }
    predictions = dict(
        sorted_tuples(
            models.event_takings_model(spark, sample_dir), "row_no", "predicted"
        )
    )
    assert (
        predictions.keys() == events.keys() - train_revenue.keys()
        and min(predictions.values()) >= 0
    )
    test_ids = [row_no for row_no in predictions if revenue[row_no] is not None]
    error = sum(
        abs(predictions[row_no] - float(revenue[row_no])) for row_no in test_ids
    )
    assert (
        error
        < sum(
            abs(median(train_revenue.values()) - revenue[row_no]) for row_no in test_ids
        )
        / 4
    )


def test_forecasts_match_trailing_mean_accuracy_without_data_leakage(
    spark, sample_dir, keeper
):
    units = Counter()
    for line in expected_sales_lines(keeper):
        style = keeper.master[line["item"]]["style"]
        units[style, line["sales_date"].replace(day=1)] += line["qty"]
    forecasts = models.style_demand_forecast(spark, sample_dir)
    forecast_rows = sorted_tuples(forecasts)
    styles = {style for style, month in units if style and month <= date(2026, 9, 1)}
    expected_keys = sorted(
        product(styles, [date(2026, month, 1) for month in (10, 11, 12)])
    )
    assert [row[:3] for row in forecast_rows] == [
        (*key, units[key]) for key in expected_keys
    ]
    means = {
        s: float(sum(units[s, date(2026, m, 1)] for m in range(4, 10))) / 6
        for s in styles
    }
    error = sum(
        abs(float(actual) - forecast) for _, _, actual, forecast in forecast_rows
    )
    assert error <= 1.1 * sum(
        abs(float(actual) - means[style]) for style, _, actual, _ in forecast_rows
    )

    ledgers = Ledgers.from_parquet(spark, sample_dir)
    train_sales = ledgers.sales_lines.where("sales_date <= '2026-09-30'")
    train_only_forecasts = demand.forecast_style_demand(
        train_sales, ledgers.items, date(2026, 9, 30)
    )
    assert sorted_tuples(train_only_forecasts.drop("actual")) == sorted_tuples(
        forecasts.drop("actual")
    )


def test_learned_stock_levels_beat_manual_levels_on_held_out_demand(
    spark, sample_dir, keeper
):
    as_of = date(2026, 9, 30)
    period_demand = Counter()
    for line in expected_sales_lines(keeper):
        item = keeper.master[line["item"]]
        period = ((line["sales_date"] - as_of).days - 1) // 14
        period_demand[item["style"], item["category"], period] += line["qty"]
    levels = records(models.learned_stock_levels(spark, sample_dir, as_of))
    levels_by_key = {(row["style"], row["category"]): row for row in levels}
    keys = {
        (style, category) for style, category, _ in period_demand if style and category
    }
    assert keys <= set(levels_by_key)
    samples = [
        (levels_by_key[key], period_demand[*key, n]) for key in keys for n in range(6)
    ]

    def quantile_loss(level_col):
        """Return total loss, weighting shortages 19:1 against surplus for a 95% service level."""
        return sum(
            max(19 * (qty - row[level_col]), row[level_col] - qty)
            for row, qty in samples
        )

    assert sum(qty <= row["stock_level"] for row, qty in samples) >= 0.85 * len(samples)
    assert quantile_loss("stock_level") < quantile_loss("hand_set_level")
    default_categories = {
        row["category"] for row in levels if row["style"] is row["item"] is None
    }
    assert {"Supplies", "Print"} <= default_categories


def test_stock_levels_and_reorder_points_use_past_demand_artwork_and_shrinkage(
    spark, tmp_path
):
    tables = example_tables()
    tables["item_master"].append(
        {"row_no": 99, "item": "new", "style": "OWL", "category": "Card"}
    )
    tables["count_sheet"] = [{"row_no": 1, "count_date": "1/6/2025", "BOARD": "2"}]
    lead_times = [("BOARD", 7), ("BOARD", 28), ("MAT", 7), ("MAT", None)]
    tables["lead_times"] = [
        {"row_no": n, "item": item, "lead_days": days}
        for n, (item, days) in enumerate(lead_times)
    ]
    source_dir = write_tables(tmp_path, tables)
    as_of = date(2025, 1, 6)
    with patch.object(Ledgers, "from_parquet", cache(Ledgers.from_parquet)):
        levels = models.learned_stock_levels(spark, source_dir, as_of)
        later_levels = models.learned_stock_levels(spark, source_dir)
        reorder_points = models.reorder_points(spark, source_dir, as_of)

    # With one period of history, the stock level for demand d is ceil(d + 1.645 * sqrt(d)).
    columns = ("coalesce(item, style)", "category", "demand", "lost", "stock_level")
    assert sorted_tuples(
        levels.where("coalesce(item, style) IS NOT NULL"), *columns
    ) == [
        ("BOARD", "Supplies", 9, 5, 14),
        ("FOX", "Card", 1 + 2, 0, 5),
        ("FOX", "Print", 3 + 4, 0, 8),
        ("FOX", "Sticker", 9, 0, 14),
        ("FRAME", "Supplies", 1, 0, 3),
        ("MAT", "Supplies", 4, 0, 8),
        ("OWL", "Card", 0, 0, 0),
        ("SLEEVE", "Supplies", 5, 0, 9),
    ]
    assert sorted_tuples(
        later_levels.where("item = 'BOARD'"), "demand", "stock_level"
    ) == [(9, 1)]
    assert sorted_tuples(
        reorder_points.where("item IN ('BOARD', 'MAT')").drop("supplier")
    ) == [
        ("BOARD", 28, True, 9, 46, 2, True),
        ("MAT", 14, False, 4, 13, 0, True),
    ]


@pytest.mark.parametrize(
    "query, expected",
    [
        (models.event_takings_model, [(1, date(2026, 12, 1), None, 0)]),
        (models.implied_selling_prices, []),
        (models.style_demand_forecast, []),
        (models.learned_stock_levels, []),
    ],
)
def test_models_handle_empty_training_data(spark, tmp_path, query, expected):
    events = [{"row_no": 1, "sales_date": "12/1/2026", "unheard_of": "2"}]
    result = sorted_tuples(
        query(spark, write_tables(tmp_path, {"sales_sheet": events}))
    )
    assert result == expected
