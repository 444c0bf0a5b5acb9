-- Dated purchases with typed dates, times and costs.
SELECT purchase_id, read_time(entry_time) AS entered_at,
    read_date(p.purchase_date) AS purchase_date, invoice, item, quantity_bought AS qty,
    read_money(price_each) AS cost, price_each, subtotal, status
FROM purchase_log AS p
WHERE read_date(p.purchase_date) > DATE '2024-12-31'
