-- Lots on hand by their age at the end of 2026.
WITH lots AS (
    SELECT c.*, DATE '2026-12-31' - coalesce(purchase_date, made_date) AS age
    FROM current_inventory AS c
    LEFT JOIN clean_purchases USING (purchase_id)
    LEFT JOIN production_lots USING (batch_id)
    WHERE c.qty > 0 AND age IS NOT NULL
)
SELECT category, subcategory,
    CASE
        WHEN age > 365 THEN '366+'
        WHEN age > 180 THEN '181-365'
        WHEN age > 90 THEN '91-180'
        WHEN age > 30 THEN '31-90'
        ELSE '0-30'
    END AS age_band,
    count(*) AS lots, sum(l.qty)::DECIMAL(18, 4) AS qty,
    coalesce(sum(l.qty::DECIMAL(24, 4) * cost), 0)::DECIMAL(28, 8) AS value,
    max(age)::INTEGER AS oldest_days
FROM lots AS l
GROUP BY ALL
