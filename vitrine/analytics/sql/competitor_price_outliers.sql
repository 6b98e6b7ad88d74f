WITH medians AS (
    SELECT id_produto, median(preco_concorrente::DECIMAL(18, 4)) AS middle
    FROM silver_preco_competidores
    GROUP BY ALL
)
SELECT
    id_produto, nome_concorrente, data_da_coleta, preco_concorrente,
    middle::DOUBLE AS median_price,
    if(preco_concorrente > middle, 'high', 'low') AS direction
FROM silver_preco_competidores
JOIN medians USING (id_produto)
WHERE preco_concorrente > 3 * middle OR 3 * preco_concorrente < middle
