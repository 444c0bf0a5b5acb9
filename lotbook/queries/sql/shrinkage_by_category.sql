-- Count variances per month and category.
SELECT date_trunc('month', count_date)::DATE AS month, category, count(*) AS counts,
    count(*) FILTER (variance = 0) AS exact_counts,
    coalesce(-sum(variance) FILTER (variance < 0), 0)::DECIMAL(18, 4) AS lost,
    coalesce(sum(variance) FILTER (variance > 0), 0)::DECIMAL(18, 4) AS found
FROM count_adjustments
LEFT JOIN item_dimension USING (item)
GROUP BY ALL
