"""Tests for the audit's consistency checks on the books."""

import pytest
from lotbook.queries import books as queries
from tests.bookkeeper import OPENING_DATE
from tests.support import sorted_tuples

CORRUPTION_CASES = [
    ("purchase_ledger", {"qty_left": 1}, {"lot_balance_follows_from_movements"}),
    ("purchase_ledger", {"qty": 1, "qty_left": -1}, {"lot_is_not_overdrawn"}),
    ("production_ledger", {"move_date": OPENING_DATE}, {"lot_is_drawn_after_purchase"}),
    ("production_lots", {"cost": 9}, {"batch_cost_follows_from_components"}),
    ("event_sales_ledger", {"batch_id": 3}, {"batch_status_follows_from_movements"}),
    ("event_sales_ledger", {"sales_id": 99}, {"sales_ids_are_gap_free"}),
    ("current_inventory", {"qty": 5}, {"inventory_equals_latest_history"}),
]


def test_audit_passes_for_books_built_from_dirty_data(spark, messy_dir):
    findings = sorted_tuples(queries.audit_books(spark, messy_dir))
    assert len(findings) == 8
    assert all(checked > 0 and failures == 0 for _, checked, failures in findings)
