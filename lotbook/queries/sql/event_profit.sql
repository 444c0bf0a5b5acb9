-- Takings less expenses and cost of goods, per event.
SELECT row_no, event_id, sales_date, event_name, city, read_money(total_sales) AS takings,
    coalesce(read_money(tabling_costs), 0)::DECIMAL(18, 4) AS expenses,
    coalesce(units, 0)::DECIMAL(18, 4) AS qty, coalesce(value, 0)::DECIMAL(28, 8) AS goods_cost,
    (takings - expenses - goods_cost)::DECIMAL(28, 8) AS profit
FROM event_ledger
LEFT JOIN (
    SELECT row_no, sum(qty) AS units, sum(qty::DECIMAL(24, 4) * cost) AS value
    FROM event_sales_ledger
    GROUP BY ALL
) USING (row_no)
