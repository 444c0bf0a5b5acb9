-- Stock of unknown and unclassified items.
SELECT m.item, IF(d.item IS NULL, 'unknown', 'unclassified') AS reason,
    count(DISTINCT purchase_id) + count(DISTINCT batch_id) AS lots,
    sum(m.qty)::DECIMAL(18, 4) AS qty,
    coalesce(sum(m.qty::DECIMAL(24, 4) * cost), 0)::DECIMAL(28, 8) AS value
FROM stock_movements AS m
LEFT JOIN item_dimension AS d ON d.item = m.item
WHERE stock_kind IS NULL
GROUP BY ALL
