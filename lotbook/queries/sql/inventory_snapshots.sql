-- All stock rows after the last step of each quarter.
SELECT quarter_end, q.run_id, item, purchase_id, batch_id, qty, cost, stock_date, activity
FROM (
    SELECT last_day(date_trunc('quarter', step_date) + INTERVAL 2 MONTH) AS quarter_end,
        max(run_id) AS run_id
    FROM posting_steps
    GROUP BY ALL
) AS q
JOIN inventory_history AS h ON h.run_id <= q.run_id AND q.run_id < coalesce(next_run_id, 1e18)
