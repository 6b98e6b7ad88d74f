WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(data_venda)), max(data_venda), INTERVAL 1 MONTH
    ))::DATE AS report_month
    FROM silver_vendas
),
spent AS (
    SELECT
        report_month,
        sum(receita_total) FILTER (data_da_venda < report_month) AS opening,
        sum(receita_total) AS closing
    FROM months
    JOIN silver_vendas ON data_da_venda <= last_day(report_month)
    GROUP BY report_month, id_cliente
)
SELECT
    report_month,
    ifnull(
        ['REGULAR', 'TOP_TIER', 'VIP'][1 + (opening >= 5000)::INT + (opening >= 10000)::INT], 'NONE'
    ) AS from_segment,
    ['REGULAR', 'TOP_TIER', 'VIP'][1 + (closing >= 5000)::INT + (closing >= 10000)::INT]
        AS to_segment,
    count(*) AS total_clientes
FROM spent
GROUP BY ALL
