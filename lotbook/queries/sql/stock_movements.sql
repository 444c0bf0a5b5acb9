-- The net change of each lot per step.
SELECT run_id, a.item, a.purchase_id, b.batch_id, step_date, activity,
    max(a.entered_at) AS entered_at,
    sum(IF(activity = 'Sales', -a.qty, a.qty))::DECIMAL(18, 4) AS qty,
    coalesce(p.cost, b.cost) AS cost
FROM activity_log AS a
LEFT JOIN clean_purchases AS p ON p.purchase_id = a.purchase_id
LEFT JOIN production_lots AS b ON b.batch_id = IF(a.purchase_id IS NULL, a.batch_id, NULL)
WHERE activity != 'Inventory'
GROUP BY ALL
