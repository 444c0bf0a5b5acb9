-- Each lot's status at the end of November 2026, against its final one.
WITH lots AS (
    SELECT 'purchase' AS lot_kind, purchase_id AS lot_id, p.item, p.purchase_date AS since,
        IF(
            p.status = 'Active' AND coalesce(p.qty, 0) + coalesce(moved, 0) <= 0,
            'Exhausted',
            p.status
        ) AS earlier,
        l.status
    FROM clean_purchases AS p
    JOIN purchase_ledger AS l USING (purchase_id)
    LEFT JOIN (
        SELECT purchase_id, sum(qty) AS moved
        FROM purchase_lot_movements
        WHERE move_date <= DATE '2026-11-30'
        GROUP BY ALL
    ) USING (purchase_id)
    UNION ALL
    SELECT 'batch', batch_id, item, made_date,
        IF(taken_date <= DATE '2026-11-30', status, 'Active'), status
    FROM production_lots
    LEFT JOIN finished_withdrawals USING (batch_id, item)
)
SELECT lot_kind, lot_id, item, IF(since <= DATE '2026-11-30', earlier, NULL) AS old_status, status,
    CASE
        WHEN since > DATE '2026-11-30' THEN 'inserted'
        WHEN earlier IS DISTINCT FROM status THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM lots
