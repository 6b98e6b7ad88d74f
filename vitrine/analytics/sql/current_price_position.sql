WITH latest AS (
    SELECT DISTINCT ON (id_produto, nome_concorrente) *
    FROM silver_preco_competidores
    ORDER BY id_produto, nome_concorrente, data_coleta DESC
)
SELECT
    id_produto AS produto_id,
    preco_atual AS nosso_preco,
    count(*) AS total_concorrentes,
    min(preco_concorrente) AS lowest_price,
    sum(preco_concorrente)::DOUBLE / count(*) AS mean_price,
    max(preco_concorrente) AS highest_price,
    first(nome_concorrente ORDER BY preco_concorrente, nome_concorrente) AS cheapest_competitor,
    CASE sign(sum(preco_atual - preco_concorrente))
        WHEN 1 THEN if(preco_atual > highest_price, 'MAIS_CARO_QUE_TODOS', 'ACIMA_DA_MEDIA')
        WHEN -1 THEN if(preco_atual < lowest_price, 'MAIS_BARATO_QUE_TODOS', 'ABAIXO_DA_MEDIA')
        WHEN 0 THEN 'NA_MEDIA'
        ELSE 'SEM_DADOS'
    END AS classificacao_preco
FROM latest
JOIN silver_produtos USING (id_produto)
GROUP BY id_produto, preco_atual
