-- Current inventory summed over lots.
SELECT item, style, subcategory, category, final_product, input_product,
    sum(c.qty)::DECIMAL(18, 4) AS qty,
    coalesce(sum(c.qty::DECIMAL(24, 4) * cost), 0)::DECIMAL(28, 8) AS value,
    count(coalesce(purchase_id, batch_id)) FILTER (c.qty > 0) AS open_lots
FROM current_inventory AS c
GROUP BY ALL
