-- Demand that was not fully served.
WITH demand AS (
    SELECT 'material' AS kind, 'Consumption' AS move_type, batch_id AS ref_id, component AS item,
        made_date AS short_date, qty::DECIMAL(18, 4) AS wanted
    FROM component_demand
    UNION ALL
    SELECT 'resale', 'Sale', row_no, item, sales_date, qty
    FROM unpivot_sales
    WHERE subcategory = 'Sticker'
)
SELECT kind, ref_id, item, short_date, wanted,
    (wanted + coalesce(sum(qty), 0))::DECIMAL(18, 4) AS missing
FROM demand
LEFT JOIN purchase_lot_movements USING (move_type, ref_id, item)
GROUP BY kind, ref_id, item, short_date, wanted
HAVING missing > 0
UNION ALL
SELECT IF(kind = 'Sale', 'produced', 'teardown'), row_no, item, taken_date,
    count(*)::DECIMAL(18, 4), (count(*) - count(batch_id))::DECIMAL(18, 4) AS missing
FROM finished_withdrawals
GROUP BY ALL
HAVING missing > 0
