-- Stated subtotals against quantity times price, per invoice.
SELECT invoice, count(*) AS lines, count(typed - product) AS checked_lines,
    count(*) FILTER (abs(typed - product) > 0.01) AS wrong_lines,
    coalesce(sum(typed) FILTER (product IS NOT NULL), 0)::DECIMAL(18, 4) AS stated,
    coalesce(sum(product) FILTER (typed IS NOT NULL), 0)::DECIMAL(28, 8) AS computed
FROM (
    SELECT nullif(trimmed(invoice), '') AS invoice, read_money(subtotal) AS typed,
        quantity_bought::DECIMAL(24, 4) * read_money(price_each) AS product
    FROM purchase_log
)
GROUP BY invoice
