-- The latest count less the sales since.
SELECT c.item, count_date, c.qty AS counted, coalesce(sum(s.qty), 0)::DECIMAL(18, 4) AS sold,
    (c.qty - coalesce(sum(s.qty), 0))::DECIMAL(18, 4) AS qty,
    (SELECT max(sales_date) FROM event_ledger) AS as_of
FROM stream_latest_counts AS c
LEFT JOIN unpivot_sales AS s ON s.item = c.item AND sales_date >= count_date
GROUP BY c.item, count_date, c.qty
