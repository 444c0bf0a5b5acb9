-- Purchase lots with what is left of them.
SELECT p.* REPLACE (
        IF(status = 'Active' AND coalesce(qty, 0) + coalesce(moved, 0) <= 0, 'Exhausted', status)
            AS status
    ),
    (coalesce(qty, 0) + coalesce(moved, 0))::DECIMAL(18, 4) AS qty_left
FROM clean_purchases AS p
LEFT JOIN (SELECT purchase_id, sum(qty) AS moved FROM purchase_lot_movements GROUP BY ALL)
    USING (purchase_id)
