-- Each item's book quantity at the end of every day on which it moved.
SELECT item, step_date, sum(sum(qty)) OVER (PARTITION BY item ORDER BY step_date) AS balance
FROM stock_movements
GROUP BY item, step_date
