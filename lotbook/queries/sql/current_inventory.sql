-- The latest balance of each stock row, with its item's attributes.
SELECT entered_at, stock_date, activity, item, style, subcategory, category, final_product,
    input_product, purchase_id, batch_id, qty, cost
FROM inventory_history
JOIN item_dimension USING (item)
WHERE next_run_id IS NULL
