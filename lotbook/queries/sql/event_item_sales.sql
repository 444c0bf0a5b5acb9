-- The sales ledger per event and item.
SELECT sales_date, event_id, event_name, item, sum(s.qty)::DECIMAL(18, 4) AS qty,
    count(DISTINCT purchase_id) + count(DISTINCT batch_id) AS lots,
    coalesce(sum(s.qty::DECIMAL(24, 4) * cost), 0)::DECIMAL(28, 8) AS value
FROM event_sales_ledger AS s
GROUP BY ALL
