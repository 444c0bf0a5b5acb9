-- From each day that ran out to the next day that closed with stock.
SELECT s.item, s.step_date AS start_date, e.step_date AS end_date,
    (e.step_date - s.step_date)::INTEGER AS days
FROM (
    SELECT *
    FROM daily_balances
    QUALIFY balance <= 0 AND lag(balance) OVER (PARTITION BY item ORDER BY step_date) > 0
) AS s
ASOF LEFT JOIN (SELECT * FROM daily_balances WHERE balance > 0) AS e
    ON s.item = e.item AND s.step_date < e.step_date
