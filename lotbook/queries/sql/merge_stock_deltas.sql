-- The balance of every lot after all its movements.
SELECT item, purchase_id, batch_id, sum(qty)::DECIMAL(18, 4) AS qty, cost,
    max(run_id) AS last_run_id
FROM stock_movements
GROUP BY ALL
