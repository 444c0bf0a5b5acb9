-- Mean price per item and month, against the month before.
SELECT *, spend::DOUBLE / qty AS mean_price,
    mean_price / nullif(lag(mean_price) OVER (PARTITION BY item ORDER BY month), 0) AS price_ratio
FROM (
    SELECT item, date_trunc('month', purchase_date)::DATE AS month,
        sum(p.qty)::DECIMAL(18, 4) AS qty,
        sum(p.qty::DECIMAL(24, 4) * cost)::DECIMAL(28, 8) AS spend
    FROM clean_purchases AS p
    WHERE item IS NOT NULL AND p.qty > 0 AND cost IS NOT NULL
    GROUP BY ALL
)
