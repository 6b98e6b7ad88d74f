WITH dated AS (
    SELECT DISTINCT ON (id_produto, data_criacao) id_produto, data_criacao, preco_atual
    FROM product_versions
    WHERE data_criacao IS NOT NULL
    ORDER BY id_produto, data_criacao, nome_produto, categoria, marca, preco_atual
),
starts AS (
    SELECT * FROM dated
    QUALIFY [preco_atual] IS DISTINCT FROM
        lag([preco_atual]) OVER (PARTITION BY id_produto ORDER BY data_criacao)
),
changes AS (
    SELECT
        id_produto,
        data_criacao AS changed_at,
        lag(preco_atual) OVER in_time AS old_price,
        preco_atual AS new_price,
        greatest(lag(data_criacao) OVER in_time, (SELECT min(data_venda) FROM silver_vendas))
            AS clear_from,
        least(lead(data_criacao) OVER in_time, (SELECT max(data_venda) FROM silver_vendas))
            AS clear_until
    FROM starts
    WHERE EXISTS (FROM silver_vendas)
    WINDOW in_time AS (PARTITION BY id_produto ORDER BY data_criacao)
)
SELECT
    changes.id_produto, changed_at, old_price, new_price,
    (100 * (new_price - old_price))::DOUBLE / old_price::DOUBLE AS change_pct,
    sum(if(data_venda < changed_at, quantidade, 0))::BIGINT AS units_before,
    sum(if(data_venda < changed_at, receita_total, 0))::DECIMAL(31, 2) AS revenue_before,
    sum(if(data_venda >= changed_at, quantidade, 0))::BIGINT AS units_after,
    sum(if(data_venda >= changed_at, receita_total, 0))::DECIMAL(31, 2) AS revenue_after
FROM changes
LEFT JOIN silver_vendas AS sale
    ON sale.id_produto = changes.id_produto
    AND data_venda >= changed_at - INTERVAL 28 DAYS
    AND data_venda < changed_at + INTERVAL 28 DAYS
WHERE old_price > 0 AND new_price > 0
    AND changed_at BETWEEN clear_from + INTERVAL 28 DAYS AND clear_until - INTERVAL 28 DAYS
GROUP BY ALL
