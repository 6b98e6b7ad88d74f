WITH missing AS (SELECT id_produto AS id FROM silver_produtos WHERE status_cadastro = 'INFERIDO')
SELECT
    id AS id_produto,
    (SELECT count(*) FROM vendas WHERE id_produto::VARCHAR = id)
        + (SELECT count(*) FROM preco_competidores WHERE id_produto::VARCHAR = id) AS raw_mentions,
    (SELECT count(*) FROM silver_vendas WHERE id_produto = id) AS total_vendas,
    (SELECT ifnull(sum(receita_total), 0) FROM silver_vendas WHERE id_produto = id)::DECIMAL(31, 2)
        AS receita_total,
    (SELECT count(*) FROM silver_preco_competidores WHERE id_produto = id) AS observations,
    least(
        (SELECT min(data_da_venda) FROM silver_vendas WHERE id_produto = id),
        (SELECT min(data_da_coleta) FROM silver_preco_competidores WHERE id_produto = id)
    ) AS first_seen
FROM missing
