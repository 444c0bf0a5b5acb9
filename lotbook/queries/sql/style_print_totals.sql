-- Stock per item, and per style for its finished prints.
SELECT item, false AS is_total, style, subcategory, category, final_product, input_product, qty
FROM stock_per_item
UNION ALL
SELECT style || '-SumP', true, style, 'SumPrint', 'Print', true, false, sum(qty)::DECIMAL(18, 4)
FROM stock_per_item
WHERE style IS NOT NULL AND category = 'Print' AND final_product
GROUP BY style
