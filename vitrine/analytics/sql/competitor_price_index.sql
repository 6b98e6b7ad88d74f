WITH ratios AS (
    SELECT
        nome_concorrente, categoria, date_trunc('month', data_coleta)::DATE AS price_month,
        id_produto, sum(preco_concorrente) AS theirs, sum(preco_atual) AS ours
    FROM silver_preco_competidores
    JOIN silver_produtos USING (id_produto)
    WHERE preco_atual > 0
    GROUP BY ALL
)
SELECT
    nome_concorrente, categoria, price_month,
    count(*) AS total_produtos,
    100 * geomean(theirs::DOUBLE / ours::DOUBLE) AS price_index,
    count(*) FILTER (theirs < ours) AS cheaper_products
FROM ratios
GROUP BY 1, 2, 3
