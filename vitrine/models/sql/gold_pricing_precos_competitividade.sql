SELECT
    product.id_produto AS produto_id, nome_produto, categoria, marca,
    preco_atual AS nosso_preco,
    total::DOUBLE / n AS preco_medio_concorrentes,
    lowest AS preco_minimo_concorrentes,
    highest AS preco_maximo_concorrentes,
    rivals AS total_concorrentes,
    n = 0 AS sem_dados_concorrente,
    (100 * (preco_atual * n - total))::DOUBLE / total::DOUBLE AS diferenca_percentual_vs_media,
    (100 * (preco_atual - lowest))::DOUBLE / lowest::DOUBLE AS diferenca_percentual_vs_minimo,
    CASE sign(preco_atual * n - total)
        WHEN 1 THEN if(preco_atual > highest, 'MAIS_CARO_QUE_TODOS', 'ACIMA_DA_MEDIA')
        WHEN -1 THEN if(preco_atual < lowest, 'MAIS_BARATO_QUE_TODOS', 'ABAIXO_DA_MEDIA')
        WHEN 0 THEN 'NA_MEDIA'
        ELSE 'SEM_DADOS'
    END AS classificacao_preco,
    ifnull(revenue, 0)::DECIMAL(31, 2) AS receita_total,
    ifnull(units, 0)::BIGINT AS quantidade_total
FROM silver_produtos AS product,
    LATERAL (
        SELECT
            sum(preco_concorrente), count(*), min(preco_concorrente), max(preco_concorrente),
            count(DISTINCT lower(nome_concorrente))
        FROM silver_preco_competidores AS seen
        WHERE seen.id_produto = product.id_produto
    ) AS market (total, n, lowest, highest, rivals),
    LATERAL (
        SELECT sum(sale.receita_total), sum(quantidade)
        FROM silver_vendas AS sale
        WHERE sale.id_produto = product.id_produto
    ) AS sold (revenue, units)
