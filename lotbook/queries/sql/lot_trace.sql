-- Where each active lot went.
WITH uses AS (
    SELECT purchase_id, -qty AS used, 'Resold' AS went, ref_id AS row_no, move_date AS sold_on
    FROM purchase_lot_movements
    WHERE move_type = 'Sale'
    UNION ALL
    SELECT m.purchase_id, -m.qty, status, row_no, sales_date
    FROM purchase_lot_movements AS m
    JOIN production_lots ON batch_id = ref_id AND move_type = 'Consumption'
    LEFT JOIN event_sales_ledger USING (batch_id)
)
SELECT purchase_id, item, qty,
    sum(IF(went = 'Resold', used, 0))::DECIMAL(18, 4) AS resold,
    sum(IF(went = 'Exhausted', used, 0))::DECIMAL(18, 4) AS in_sold_goods,
    sum(IF(went = 'Active', used, 0))::DECIMAL(18, 4) AS in_stocked_goods,
    (qty - sum(IF(went != 'Cannibalized', used, 0)))::DECIMAL(18, 4) AS on_shelf,
    count(DISTINCT row_no) AS events, max(sold_on) AS last_sale_date
FROM clean_purchases
LEFT JOIN uses USING (purchase_id)
WHERE status = 'Active' AND qty > 0
GROUP BY purchase_id, item, qty
