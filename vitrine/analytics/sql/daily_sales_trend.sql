WITH calendar AS (
    SELECT unnest(generate_series(min(data_da_venda), max(data_da_venda), INTERVAL 1 DAY))::DATE
        AS day
    FROM silver_vendas
)
SELECT
    day AS data_venda,
    sum(if(data_da_venda = day, receita_total, 0))::DECIMAL(31, 2) AS receita_total,
    sum(if(data_da_venda > day - 7, receita_total, 0))::DECIMAL(31, 2) AS revenue_7d,
    sum(if(month(data_da_venda) = month(day), receita_total, 0))::DECIMAL(31, 2)
        AS revenue_month_to_date,
    count(DISTINCT id_cliente) FILTER (data_da_venda > day - 30) AS active_customers_30d
FROM calendar
LEFT JOIN silver_vendas ON data_da_venda BETWEEN day - 30 AND day
GROUP BY day
