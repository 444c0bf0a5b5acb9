-- Resale allocations per item and month.
SELECT item, date_trunc('month', sales_date)::DATE AS month,
    coalesce(sum(r.qty) FILTER (purchase_id IS NOT NULL), 0)::DECIMAL(18, 4) AS qty,
    coalesce(sum(r.qty::DECIMAL(24, 4) * cost), 0)::DECIMAL(28, 8) AS value,
    coalesce(sum(r.qty) FILTER (purchase_id IS NULL), 0)::DECIMAL(18, 4) AS missing
FROM resale_fifo AS r
GROUP BY ALL
