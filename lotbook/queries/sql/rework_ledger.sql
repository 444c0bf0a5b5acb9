-- For each unit reworked, the batch taken apart and the batch built.
SELECT row_no, unit_no, rework_id, r.entered_at, rework_date, input_item,
    w.batch_id AS input_batch_id, output_item, u.batch_id AS output_batch_id, 1::BIGINT AS qty
FROM rework_orders AS r
JOIN production_units AS u USING (row_no)
JOIN finished_withdrawals AS w USING (row_no, unit_no)
WHERE u.activity = 'Cannibalization' AND w.kind = 'Teardown'
