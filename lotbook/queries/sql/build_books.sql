-- Control totals of the nine tables.
WITH amounts (table_name, qty, cost) AS (
    SELECT 'item_dimension', 0, 0 FROM item_dimension
    UNION ALL SELECT 'event_ledger', 0, 0 FROM event_ledger
    UNION ALL SELECT 'purchase_ledger', qty, cost FROM purchase_ledger
    UNION ALL SELECT 'production_ledger', qty, cost FROM production_ledger
    UNION ALL SELECT 'production_lots', qty, cost FROM production_lots
    UNION ALL SELECT 'event_sales_ledger', qty, cost FROM event_sales_ledger
    UNION ALL SELECT 'rework_ledger', qty, 0 FROM rework_ledger
    UNION ALL SELECT 'current_inventory', qty, cost FROM current_inventory
    UNION ALL SELECT 'inventory_history', qty, cost FROM inventory_history
)
SELECT table_name, count(amounts.table_name) AS row_count,
    coalesce(sum(qty), 0)::DECIMAL(18, 4) AS qty_total,
    coalesce(sum(qty::DECIMAL(24, 4) * cost), 0)::DECIMAL(28, 8) AS value_total
FROM unnest([
    'item_dimension', 'event_ledger', 'purchase_ledger', 'production_ledger', 'production_lots',
    'event_sales_ledger', 'rework_ledger', 'current_inventory', 'inventory_history'
]) AS books (table_name)
LEFT JOIN amounts USING (table_name)
GROUP BY books.table_name
