SELECT
    ano_venda, mes_venda,
    sum(receita_total)::DECIMAL(31, 2) AS receita_total,
    sum(quantidade)::BIGINT AS quantidade_total,
    count(*) AS total_vendas,
    sum(receita_total)::DOUBLE / count(*) AS ticket_medio
FROM silver_vendas
GROUP BY ALL
