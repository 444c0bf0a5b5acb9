-- Opening to closing stock value, for every month from the first movement to the last.
WITH flows AS (
    SELECT date_trunc('month', step_date)::DATE AS moved_in, activity,
        coalesce(sum(qty::DECIMAL(24, 4) * cost), 0) AS value
    FROM stock_movements
    GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(min(moved_in), max(moved_in), INTERVAL 1 MONTH))::DATE AS month
    FROM flows
)
SELECT month,
    sum(IF(moved_in < month, value, 0))::DECIMAL(28, 8) AS opening,
    sum(IF(moved_in = month AND activity = 'Purchase', value, 0))::DECIMAL(28, 8) AS purchased,
    sum(IF(moved_in = month AND activity = 'Sales', -value, 0))::DECIMAL(28, 8) AS goods_sold,
    sum(IF(moved_in = month AND activity IN ('Production', 'Cannibalization'), value, 0))
        ::DECIMAL(28, 8) AS rounding,
    sum(value)::DECIMAL(28, 8) AS closing
FROM months
JOIN flows ON moved_in <= month
GROUP BY month
