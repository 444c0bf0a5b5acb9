-- The master row in force for each item.
SELECT item, style, subcategory, category, final_product, input_product,
    CASE
        WHEN category = 'Sticker' OR input_product THEN 'purchased'
        WHEN final_product AND category IS NOT NULL THEN 'made'
    END AS stock_kind
FROM item_master
WHERE item IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY item)
