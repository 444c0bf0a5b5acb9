"""Test reports against hand-calculated results for two years of the example stall's data."""

from datetime import date
from decimal import Decimal
from functools import cache
from unittest.mock import patch

import pytest

from lotbook import Ledgers
from lotbook.queries import analysis, books, sheets, stock, streams
from tests.example import example_tables
from tests.support import sorted_tuples, write_tables

JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)
OCT = date(2026, 10, 1)


def make_purchase(purchase_id, purchase_date, item, qty, price, **overrides):
    fields = {
        "purchase_date": purchase_date,
        "item": item,
        "quantity_bought": qty and Decimal(qty),
    }
    return (
        {"purchase_id": purchase_id, "price_each": price, "status": "Active"}
        | fields
        | overrides
    )


def count(row_no, count_date, **quantities):
    cells = [
        {"item": item.replace("_", "-"), "qty": qty} for item, qty in quantities.items()
    ]
    return {"row_no": row_no, "count_date": count_date, "other_cells": cells}


def event(row_no, sales_date, name, revenue, costs=None, stickers=None):
    amounts = {"total_sales": revenue, "tabling_costs": costs}
    return {
        "row_no": row_no,
        "sales_date": sales_date,
        "event_name": name,
        "FOX-Stk": stickers,
    } | amounts


def to_sorted_tuples(df, *columns):
    """Return the rows as sorted tuples, converting Decimal values to floats."""
    rows = sorted_tuples(df, *columns)
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]


@pytest.fixture(scope="module")
def stall(spark, tmp_path_factory):
    """Extend the example week with stock counts, about 18 inactive months, and a few more sales."""
    tables = example_tables()
    tables["item_master"].append({"row_no": 99, "item": "vague", "category": "Other"})
    tables["purchase_log"] += [
        make_purchase(10, "3/10/2025", "ghost", 4, "$2"),
        make_purchase(11, "10/2/2026", "MAT", 2, "$1"),
        make_purchase(12, "10/1/2026", "FRAME", 1, "free"),
        make_purchase(13, "12/1/2026", "vague", 1, "$1"),
    ]
    tables["sales_sheet"][0] |= {"total_sales": "$50.00", "tabling_costs": "10"}
    tables["sales_sheet"][1] |= {"total_sales": "n/a"}
    tables["sales_sheet"] += [
        event(3, "10/2/2026", "Fair", "5", stickers="1"),
        event(4, "10/3/2026", "Fair", "5", stickers="2"),
        event(5, "1/5/2025", " FAIR ", "3.10"),
        event(6, "1/5/2025", "Bazaar", "30"),
        event(7, "1/5/2025", "Ärk", "0", "1"),
        event(8, "1/5/2025", "Zoo", "0", "2"),
        event(9, "1/5/2025", " ", "999"),
    ]
    tables["count_sheet"] = [
        count(1, "2/1/2025", BOARD=""),
        count(2, "2/1/2025", BOARD="6"),
        count(3, "1/6/2025", BOARD="5", SLEEVE="6", FOX_Stk="6", ghost="1"),
    ]
    with patch.object(Ledgers, "from_parquet", cache(Ledgers.from_parquet)):
        yield write_tables(tmp_path_factory.mktemp("stall"), tables)


def test_unknown_and_unclassified_stock_is_reported_separately(spark, stall):
    assert to_sorted_tuples(stock.unlisted_stock(spark, stall)) == [
        ("ghost", "unknown", 1, 4, 8),
        ("vague", "unclassified", 1, 1, 1),
    ]


def test_component_returned_and_reused_on_same_day_does_not_end_stockout(spark, stall):
    assert to_sorted_tuples(stock.stockout_spells(spark, stall)) == [
        ("FOX-Frm", date(2025, 1, 5), None, None),
        ("FOX-Mat", date(2025, 1, 5), None, None),
        ("FRAME", date(2025, 1, 4), date(2026, 10, 1), 635),
        ("MAT", date(2025, 1, 3), date(2026, 10, 2), 637),
    ]


def test_stock_cover_90_day_window_includes_start_date_and_excludes_prior_day(
    spark, stall
):
    cover = to_sorted_tuples(stock.stock_cover(spark, stall))
    assert [row for row in cover if row[-1] is not None] == [("FOX-Stk", 3, 2, 0, 135)]
    assert len(cover) == 10 and ("BOARD", 6, 0, 0, None) in cover


def test_stock_aging_puts_90_and_91_days_in_different_buckets(spark, stall):
    assert to_sorted_tuples(stock.stock_aging(spark, stall)) == [
        ("Card", "CStock", "366+", 1, 2, 1.5, 727),
        ("Card", "Card, Greeting", "366+", 1, 1, 0.85, 727),
        ("Print", "Print", "366+", 1, 4, 14, 727),
        ("Sticker", "Sticker", "366+", 1, 3, 1.35, 727),
        ("Supplies", "Backboard", "366+", 1, 7, 3.5, 728),
        ("Supplies", "Frame", "91-180", 1, 1, 0, 91),
        ("Supplies", "Matting", "31-90", 1, 2, 2, 90),
        ("Supplies", "Sleeve", "366+", 1, 6, 0.6, 728),
    ]


def test_shrinkage_compares_last_count_of_day_with_previous_count(spark, stall):
    assert to_sorted_tuples(stock.shrinkage_by_category(spark, stall)) == [
        (JAN, None, 1, 0, 0, 1),
        (JAN, "Sticker", 1, 1, 0, 0),
        (JAN, "Supplies", 2, 1, 2, 0),
        (FEB, "Supplies", 1, 0, 0, 1),
    ]


def test_buildable_units_are_limited_by_scarcest_component(spark, stall):
    assert to_sorted_tuples(stock.buildable_units(spark, stall)) == [
        ("FOX-Card", 2, 2, "FOX-CSto"),
        ("FOX-Frm", 4, 1, "FRAME"),
        ("FOX-Mat", 4, 2, "MAT"),
    ]


def test_only_sales_since_latest_count_are_subtracted(spark, stall):
    assert to_sorted_tuples(stock.count_less_sales(spark, stall)) == [
        ("BOARD", FEB, 6, 0, 6, date(2026, 10, 3)),
        ("FOX-Stk", date(2025, 1, 6), 6, 3, 3, date(2026, 10, 3)),
        ("SLEEVE", date(2025, 1, 6), 6, 0, 6, date(2026, 10, 3)),
        ("ghost", date(2025, 1, 6), 1, 0, 1, date(2026, 10, 3)),
    ]


def test_snapshots_skip_inactive_quarters_and_retain_depleted_lots(spark, stall):
    mat_snapshots_df = stock.inventory_snapshots(spark, stall).where("item = 'MAT'")
    assert to_sorted_tuples(
        mat_snapshots_df, "quarter_end", "run_id", "purchase_id", "qty", "activity"
    ) == [
        (date(2025, 3, 31), 8, None, 0, "Initialization"),
        (date(2025, 3, 31), 8, 4, 0, "Cannibalization"),
        (date(2026, 12, 31), 13, None, 0, "Initialization"),
        (date(2026, 12, 31), 13, 4, 0, "Cannibalization"),
        (date(2026, 12, 31), 13, 11, 2, "Purchase"),
    ]


def test_sales_are_aggregated_across_consumed_lots(spark, stall):
    assert to_sorted_tuples(analysis.event_item_sales(spark, stall)) == [
        (date(2025, 1, 5), 1, "Fair", "FOX-Mat", 2, 2, 10.2),
        (date(2025, 1, 5), 1, "Fair", "FOX-Stk", 7, 2, 2.9),
        (date(2025, 1, 5), 2, "Market", "FOX-Card", 1, 1, 0.85),
        (date(2025, 1, 5), 2, "Market", "FOX-Frm", 1, 1, 1004.75),
        (date(2025, 1, 5), 2, "Market", "FOX-Stk", 2, 1, 0.9),
        (date(2026, 10, 2), None, "Fair", "FOX-Stk", 1, 1, 0.45),
        (date(2026, 10, 3), None, "Fair", "FOX-Stk", 2, 1, 0.9),
    ]


def test_event_with_unparseable_revenue_has_costs_and_null_profit(spark, stall):
    events_df = analysis.event_profit(spark, stall).where("row_no IN (1, 2, 7)")
    assert to_sorted_tuples(
        events_df, "row_no", "takings", "expenses", "qty", "goods_cost", "profit"
    ) == [
        (1, 50, 10, 9, 13.1, 26.9),
        (2, None, 0, 4, 1006.5, None),
        (7, 0, 1, 0, 0, -1),
    ]


def test_venue_ranking_normalizes_names_and_breaks_ties_by_name(spark, stall):
    assert to_sorted_tuples(analysis.venue_ranking(spark, stall)) == [
        (2025, None, 1, "bazaar", 1, 30),
        (2025, None, 2, "fair", 2, 30),
        (2025, None, 3, "ärk", 1, -1),
        (2026, None, 1, "fair", 2, 8.65),
    ]


def test_rollup_subtotals_count_distinct_events(spark, stall):
    assert to_sorted_tuples(analysis.cost_of_sales_rollup(spark, stall)) == [
        (0, None, None, None, 16, 1020.95, 4),
        (1, JAN, None, None, 13, 1019.6, 2),
        (1, OCT, None, None, 3, 1.35, 2),
        (2, JAN, "Card", None, 1, 0.85, 1),
        (2, JAN, "Print", None, 3, 1014.95, 2),
        (2, JAN, "Sticker", None, 9, 3.8, 2),
        (2, OCT, "Sticker", None, 3, 1.35, 2),
        (3, JAN, "Card", "Card, Greeting", 1, 0.85, 1),
        (3, JAN, "Print", "Framed", 1, 1004.75, 1),
        (3, JAN, "Print", "Matted", 2, 10.2, 1),
        (3, JAN, "Sticker", "Sticker", 9, 3.8, 2),
        (3, OCT, "Sticker", "Sticker", 3, 1.35, 2),
    ]


def test_stock_value_carries_forward_through_inactive_months(spark, stall):
    months = to_sorted_tuples(analysis.stock_value_rollforward(spark, stall))
    assert len(months) == 24
    assert months[:3] + months[-3:] == [
        (JAN, 0, 1042.75, 1019.6, 0, 23.15),
        (FEB, 23.15, 0, 0, 0, 23.15),
        (date(2025, 3, 1), 23.15, 8, 0, 0, 31.15),
        (OCT, 31.15, 2, 1.35, 0, 31.8),
        (date(2026, 11, 1), 31.8, 0, 0, 0, 31.8),
        (date(2026, 12, 1), 31.8, 1, 0, 0, 32.8),
    ]


def test_cost_breakdown_includes_components_of_disassembled_units(spark, stall):
    assert to_sorted_tuples(analysis.batch_cost_breakdown(spark, stall)) == [
        ("FOX-Card", JAN, 2, 1.5, 0, 0.2, 0, 0, 0),
        ("FOX-Frm", JAN, 1, 3, 0.5, 0, 1.25, 1000, 0),
        ("FOX-Mat", JAN, 3, 9.5, 1.5, 0.3, 3.75, 0, 0),
    ]


def test_lots_are_traced_through_rework_to_sales_events(spark, stall):
    assert to_sorted_tuples(
        analysis.lot_trace(spark, stall).where("purchase_id IN (1, 3, 9, 11)")
    ) == [
        (1, "FOX-Prin", 2, 0, 2, 0, 0, 2, date(2025, 1, 5)),
        (3, "SLEEVE", 10, 0, 3, 1, 6, 2, date(2025, 1, 5)),
        (9, "FOX-Stk", 10, 7, 0, 0, 3, 4, date(2026, 10, 3)),
        (11, "MAT", 2, 0, 0, 0, 2, 0, None),
    ]


def test_framing_uplift_adds_frame_cost_and_subtracts_sleeve_cost(spark, stall):
    uplift = to_sorted_tuples(analysis.rework_cost_uplift(spark, stall))
    assert uplift == [("FOX-Mat", "FOX-Frm", 1, 4.85, 1004.75, 999.9, 1, 0)]


def test_stock_merge_retains_depleted_and_unchanged_lots(spark, stall):
    merged_df = books.merge_stock_deltas(spark, stall).where(
        "item IN ('FOX-Stk', 'MAT', 'ghost')"
    )
    assert to_sorted_tuples(merged_df) == [
        ("FOX-Stk", 5, None, 0, 0.4, 5),
        ("FOX-Stk", 9, None, 3, 0.45, 12),
        ("MAT", 4, None, 0, 1.25, 4),
        ("MAT", 11, None, 2, 1, 10),
        ("ghost", 10, None, 4, 2, 8),
    ]


def test_streamed_sales_exclude_zero_and_unparseable_quantities(spark, stall):
    assert to_sorted_tuples(streams.stream_daily_item_sales(spark, stall)) == [
        (date(2025, 1, 5), "FOX-Card", "Card", 1, 1),
        (date(2025, 1, 5), "FOX-Frm", "Print", 1, 1),
        (date(2025, 1, 5), "FOX-Mat", "Print", 2, 1),
        (date(2025, 1, 5), "FOX-Stk", "Sticker", 9, 2),
        (date(2026, 10, 2), "FOX-Stk", "Sticker", 1, 1),
        (date(2026, 10, 3), "FOX-Stk", "Sticker", 2, 1),
    ]


def test_late_arriving_count_does_not_replace_newer_count(spark, stall):
    latest_df = streams.stream_latest_counts(spark, stall).where(
        "item IN ('BOARD', 'ghost')"
    )
    assert to_sorted_tuples(latest_df) == [
        ("BOARD", FEB, 2, 6, 3),
        ("ghost", date(2025, 1, 6), 3, 1, 1),
    ]


def test_rework_requests_are_deduplicated_by_id_and_date(spark, tmp_path):
    rows = [
        (7, "1/1/2025", 1),
        (7, "01/01/2025", 2),
        (7, "2/1/2025", None),
        (7, "2/1/2025", None),
    ]
    rows += [(None, "1/1/2025", 1), (None, "1/1/2025", 1), (8, "12/31/2024", 1)]
    rework_log = [
        {"row_no": n, "rework_id": rework_id, "rework_date": day, "qty": qty}
        for n, (rework_id, day, qty) in enumerate(rows)
    ]
    requests_df = streams.stream_rework_requests(
        spark, write_tables(tmp_path, {"rework_log": rework_log})
    )
    assert to_sorted_tuples(requests_df.drop("input_item", "output_item")) == [
        (0, 7, JAN, 1, 2, True),
        (2, 7, FEB, None, 2, False),
        (4, None, JAN, 1, 1, False),
        (5, None, JAN, 1, 1, False),
    ]


def test_late_rows_are_detected_by_utc_entry_date(spark, tmp_path):
    june_30 = date(2026, 6, 30)
    july_1 = date(2026, 7, 1)
    lots = [
        make_purchase(
            1, "6/29/2026", "a", 1, "1", entry_time="2026-07-01T01:00:00+02:00"
        ),
        make_purchase(2, "6/30/2026", "a", 1, "1"),
        make_purchase(3, "06/29/2026", "a", 1, "1", entry_time="7/1/2026 0:00"),
    ]
    sales = [event(1, "6/30/2026", "Fair", "1") | {"entry_time": "7/2/2026 9:00"}]
    data_dir = write_tables(tmp_path, {"purchase_log": lots, "sales_sheet": sales})
    assert to_sorted_tuples(sheets.unposted_rows(spark, data_dir)) == [
        ("purchase_log", 3, date(2026, 6, 29), "posted_date"),
        ("sales_sheet", 1, june_30, "new_date"),
    ]
    assert to_sorted_tuples(sheets.detect_late_data(spark, data_dir)) == [
        (june_30, 2, date(2026, 6, 29), 1, None, None, False, 0),
        (july_1, 1, date(2026, 6, 29), 1, june_30, 1, True, 2),
        (date(2026, 7, 2), 1, june_30, 4, june_30, 1, False, 0),
    ]


def test_reports_unknown_items_and_rework_rule_violations(spark, tmp_path):
    pairs = [
        ("FOX-Mat", "FOX-Mat"),
        ("FOX-Mat", "FOX-Card"),
        ("MAT", "FRAME"),
        ("FOX-Mat", "MAT"),
    ]
    pairs += [(" fox-mat", " fox-mat"), (None, "owl")]
    rework_log = [
        {"row_no": n, "input_item": a, "output_item": b}
        for n, (a, b) in enumerate(pairs)
    ]
    data_dir = write_tables(tmp_path, example_tables() | {"rework_log": rework_log})
    assert to_sorted_tuples(sheets.unknown_item_references(spark, data_dir)) == [
        ("rework_log", " fox-mat", 2, 4, "FOX-Mat"),
        ("rework_log", "owl", 1, 5, None),
    ]
    assert to_sorted_tuples(
        analysis.rework_rule_audit(spark, data_dir), "row_no", "problem"
    ) == [
        (0, "same_item"),
        (1, "other_category"),
        (3, "other_category"),
        (3, "other_style"),
        (4, "unknown_input"),
        (4, "unknown_output"),
        (5, "unknown_input"),
        (5, "unknown_output"),
    ]


def test_component_with_exactly_one_percent_of_demand_is_heavy_hitter(spark, tmp_path):
    production_log = [
        {
            "row_no": n,
            "production_date": "1/1/2025",
            "item_made": "x",
            "style": style,
            "qty_made": qty,
        }
        for n, (style, qty) in enumerate([("A", "983"), ("B", "10"), ("C", "7")])
    ]
    result_df = analysis.heavy_components(
        spark, write_tables(tmp_path, {"production_log": production_log})
    )
    assert to_sorted_tuples(result_df) == [("A-Prin", 983, 1000), ("B-Prin", 10, 1000)]


def test_price_trend_skips_inactive_months_and_has_null_ratio_after_zero_price(
    spark, tmp_path
):
    purchases = [
        ("1/5", 3, "$1"),
        ("1/9", 1, "5"),
        ("4/1", 2, "0"),
        ("5/1", 1, "3"),
        ("6/1", 1, "6"),
    ]
    purchases += [("6/2", 0, "99"), ("6/3", 1, "free")]
    lots = [
        make_purchase(n, f"{day}/2025", "a", qty, price)
        for n, (day, qty, price) in enumerate(purchases)
    ]
    trend_df = analysis.purchase_price_trend(
        spark, write_tables(tmp_path, {"purchase_log": lots})
    )
    assert to_sorted_tuples(
        trend_df, "month(month)", "qty", "spend", "mean_price", "price_ratio"
    ) == [
        (1, 4, 8, 2, None),
        (4, 2, 0, 0, 0),
        (5, 1, 3, 3, None),
        (6, 1, 6, 6, 2),
    ]


def test_price_outliers_differ_from_lower_median_by_factor_of_five_or_more(
    spark, tmp_path
):
    prices = [("a", price) for price in ("2", "2.01", "10", "20", "49.99", "50", "0")]
    prices += [("four_rows", price) for price in ("1", "1", "1", "100")]
    lots = [
        make_purchase(n, None, item, 1, price) for n, (item, price) in enumerate(prices)
    ]
    data_dir = write_tables(tmp_path, {"purchase_log": lots})
    assert to_sorted_tuples(analysis.purchase_price_outliers(spark, data_dir)) == [
        (0, "a", 2, 10),
        (5, "a", 50, 10),
    ]


def test_invoice_reconciliation_has_one_cent_tolerance_per_line(spark, tmp_path):
    lines = [("A1", 2, "$3.01"), (" A1 ", 2, "3.02"), ("A1", None, "3"), ("a1", 2, "3")]
    lines += [(None, 2, "?"), ("", 2, None)]
    lots = [
        make_purchase(n, None, "a", qty, "1.50", invoice=invoice, subtotal=subtotal)
        for n, (invoice, qty, subtotal) in enumerate(lines)
    ]
    data_dir = write_tables(tmp_path, {"purchase_log": lots})
    assert to_sorted_tuples(analysis.invoice_reconciliation(spark, data_dir)) == [
        (None, 2, 0, 0, 0, 0),
        ("A1", 3, 2, 1, 6.03, 6),
        ("a1", 1, 1, 0, 3, 3),
    ]
