-- Finished units. round() goes half up, so a tie above an even cent is cut off instead.
SELECT batch_id, entered_at, made_date, u.item,
    coalesce(
        IF(abs(materials) % 0.02 = 0.005, trunc(materials * 100) * 0.01, round(materials, 2)), 0
    )::DECIMAL(18, 4) AS cost,
    1::BIGINT AS qty,
    CASE kind WHEN 'Sale' THEN 'Exhausted' WHEN 'Teardown' THEN 'Cannibalized' ELSE 'Active' END
        AS status
FROM production_units AS u
LEFT JOIN finished_withdrawals USING (batch_id)
LEFT JOIN (
    SELECT ref_id AS batch_id, sum(-qty::DECIMAL(24, 4) * cost)::DECIMAL(28, 8) AS materials
    FROM purchase_lot_movements
    WHERE move_type = 'Consumption'
    GROUP BY ALL
) USING (batch_id)
