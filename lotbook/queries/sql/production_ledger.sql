-- The making of every batch, and its mirror image where the batch was torn down.
WITH making AS (
    SELECT batch_id, entered_at, move_date, activity, m.item, purchase_id, move_type, qty,
        coalesce(cost, 0)::DECIMAL(18, 4) AS cost
    FROM purchase_lot_movements AS m
    JOIN production_units ON batch_id = ref_id AND move_type = 'Consumption'
    UNION ALL
    SELECT batch_id, u.entered_at, u.made_date, activity, u.item, NULL, 'Production', 1, cost
    FROM production_units AS u
    JOIN production_lots USING (batch_id)
)
SELECT * FROM making
UNION ALL
SELECT batch_id, r.entered_at, rework_date, 'Cannibalization', item, purchase_id,
    IF(move_type = 'Production', 'Cannibalized', 'Return to Stock'), -making.qty, cost
FROM making
JOIN rework_ledger AS r ON input_batch_id = batch_id
