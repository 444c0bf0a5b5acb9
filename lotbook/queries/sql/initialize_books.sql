-- The stock of new books: every item at zero.
SELECT TIMESTAMP '2024-12-31 23:59:59' AS entered_at, DATE '2024-12-31' AS stock_date,
    'Initialization' AS activity, * EXCLUDE (stock_kind), NULL::BIGINT AS purchase_id,
    NULL::BIGINT AS batch_id, 0::DECIMAL(18, 4) AS qty, NULL::DECIMAL(18, 4) AS cost
FROM item_dimension
