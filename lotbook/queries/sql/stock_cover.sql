-- Days of stock at the use of the last 90 days of 2026.
SELECT item, qty, coalesce(sales, 0)::DECIMAL(18, 4) AS sold,
    coalesce(drawn, 0)::DECIMAL(18, 4) AS consumed,
    IF(sold + consumed > 0, 90 * greatest(qty, 0)::DOUBLE / (sold + consumed), NULL) AS cover_days
FROM stock_per_item
LEFT JOIN (
    SELECT item, sum(qty) AS sales
    FROM event_sales_ledger
    WHERE sales_date BETWEEN DATE '2026-10-03' AND DATE '2026-12-31'
    GROUP BY ALL
) USING (item)
LEFT JOIN (
    SELECT item, -sum(qty) AS drawn
    FROM production_ledger
    WHERE purchase_id IS NOT NULL AND move_date BETWEEN DATE '2026-10-03' AND DATE '2026-12-31'
    GROUP BY ALL
) USING (item)
