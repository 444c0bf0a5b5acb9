-- Components with at least 1% of all demand.
SELECT component, sum(qty)::BIGINT AS demand, (sum(sum(qty)) OVER ())::BIGINT AS total_demand
FROM component_demand
GROUP BY component
QUALIFY demand * 100 >= total_demand
