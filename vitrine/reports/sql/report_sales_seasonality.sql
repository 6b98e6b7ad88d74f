SELECT
    dia_da_semana, hora_venda,
    sum(receita_total)::DECIMAL(31, 2) AS receita_total,
    sum(total_vendas)::BIGINT AS total_vendas
FROM gold_sales_vendas_temporais
GROUP BY ALL
