-- Prices five times off their item's lower median.
SELECT purchase_id, item, cost, quantile_disc(cost, 0.5) OVER (PARTITION BY item) AS usual_cost
FROM (SELECT purchase_id, item, read_money(price_each) AS cost FROM purchase_log)
WHERE item IS NOT NULL AND cost > 0
QUALIFY count(*) OVER (PARTITION BY item) >= 5
    AND (cost >= 5 * usual_cost OR 5 * cost <= usual_cost)
