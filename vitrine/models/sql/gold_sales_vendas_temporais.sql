SELECT *, receita_total::DOUBLE / total_vendas AS ticket_medio
FROM (
    SELECT
        data_da_venda AS data_venda, ano_venda, mes_venda, dia_venda,
        ['Domingo', 'Segunda', 'Terca', 'Quarta', 'Quinta', 'Sexta', 'Sabado'][dia_semana + 1]
            AS dia_da_semana,
        hora_venda,
        sum(receita_total)::DECIMAL(31, 2) AS receita_total,
        sum(quantidade)::BIGINT AS quantidade_total,
        count(*) AS total_vendas,
        count(DISTINCT id_cliente) AS total_clientes_unicos
    FROM silver_vendas
    GROUP BY ALL
)
