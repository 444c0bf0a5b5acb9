-- All five activities in one shape.
SELECT run_id, entries.*
FROM (
    SELECT entered_at, move_date AS step_date, activity, item, qty, purchase_id, batch_id, cost
    FROM production_ledger
    UNION ALL
    SELECT entered_at, count_date, 'Inventory', item, qty, NULL, NULL, NULL FROM unpivot_counts
    UNION ALL
    SELECT entered_at, purchase_date, 'Purchase', item, coalesce(qty, 0), purchase_id, NULL, cost
    FROM clean_purchases
    WHERE item IS NOT NULL
    UNION ALL
    SELECT entered_at, sales_date, 'Sales', item, qty, purchase_id, batch_id, cost
    FROM event_sales_ledger
) AS entries
JOIN posting_steps USING (step_date, activity)
