-- Sales lines split over the lots and batches they used up.
SELECT
    row_number() OVER (
        ORDER BY sales_date, event_name NULLS LAST, item, row_no, purchase_id, batch_id
    ) AS sales_id,
    row_no, entered_at, event_id, sales_date, event_name, item, subcategory, drawn.qty, purchase_id,
    batch_id, cost
FROM (
    SELECT ref_id AS row_no, item, -qty AS qty, purchase_id, NULL AS batch_id, cost
    FROM purchase_lot_movements
    WHERE move_type = 'Sale'
    UNION ALL
    SELECT row_no, item, 1, NULL, batch_id, cost
    FROM finished_withdrawals
    JOIN production_lots USING (batch_id, item)
    WHERE kind = 'Sale'
) AS drawn
JOIN unpivot_sales USING (row_no, item)
