WITH members AS (
    SELECT id_cliente, date_trunc('month', min(data_venda))::DATE AS cohort_month
    FROM silver_vendas
    GROUP BY ALL
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, data_da_venda)::INT AS months_since,
    cohort_size,
    count(DISTINCT id_cliente) AS active_customers,
    count(DISTINCT id_cliente) / cohort_size AS retention,
    sum(receita_total)::DECIMAL(31, 2) AS receita_total
FROM silver_vendas
JOIN members USING (id_cliente)
JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
