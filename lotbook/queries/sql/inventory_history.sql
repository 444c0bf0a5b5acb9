-- Each stock row's balance after every run that touched it.
WITH touches AS (
    SELECT run_id, entered_at, step_date AS stock_date, activity, item,
        IF(stock_kind = 'purchased', m.purchase_id, NULL) AS purchase_id,
        IF(stock_kind = 'made', m.batch_id, NULL) AS batch_id,
        qty AS change,
        IF((stock_kind = 'made') = (m.purchase_id IS NULL), cost, NULL) AS cost
    FROM stock_movements AS m
    JOIN item_dimension USING (item)
    UNION ALL
    SELECT run_id, entered_at, count_date, 'Hand Count', item, NULL, NULL, variance, NULL
    FROM count_adjustments
    JOIN posting_steps ON step_date = count_date AND priority = 0
    UNION ALL
    SELECT 0, TIMESTAMP '2024-12-31 23:59:59', DATE '2024-12-31', 'Initialization', item, NULL,
        NULL, 0, NULL
    FROM item_dimension
)
SELECT run_id, lead(run_id) OVER by_run AS next_run_id, max(entered_at) AS entered_at, stock_date,
    activity, item, purchase_id, batch_id, (sum(sum(change)) OVER by_run)::DECIMAL(18, 4) AS qty,
    cost
FROM touches
WHERE item IN (SELECT item FROM item_dimension WHERE stock_kind IS NOT NULL)
GROUP BY run_id, stock_date, activity, item, purchase_id, batch_id, cost
WINDOW by_run AS (PARTITION BY item, purchase_id, batch_id ORDER BY run_id)
