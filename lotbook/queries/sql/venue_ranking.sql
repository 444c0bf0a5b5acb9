-- The three most profitable venues per year and city.
SELECT year, city,
    (row_number() OVER (PARTITION BY year, city ORDER BY profit DESC, venue))::INTEGER AS place,
    venue, events, profit
FROM (
    SELECT year(sales_date)::INTEGER AS year, nullif(lower(trimmed(e.city)), '') AS city,
        lower(trimmed(event_name)) AS venue, count(*) AS events,
        sum(e.profit)::DECIMAL(28, 8) AS profit
    FROM event_profit AS e
    WHERE e.profit IS NOT NULL AND venue != ''
    GROUP BY ALL
)
QUALIFY place <= 3
