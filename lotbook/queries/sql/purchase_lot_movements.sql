-- Draws from purchase lots, and their returns.
SELECT IF(is_sale, 'Sale', 'Consumption') AS move_type, ref_id, purchase_id, item,
    drawn_on AS move_date, -qty AS qty, cost
FROM lot_allocations
WHERE scope = 'all'
UNION ALL
SELECT 'Return to Stock', ref_id, purchase_id, item, returned_on, qty, cost
FROM lot_allocations
WHERE returned_on IS NOT NULL
