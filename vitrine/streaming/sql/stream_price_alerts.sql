SELECT
    id_produto, nome_concorrente, data_coleta, preco_concorrente,
    preco_atual AS nosso_preco,
    (100 * (preco_atual - preco_concorrente))::DOUBLE / preco_concorrente::DOUBLE AS gap_pct
FROM silver_preco_competidores
JOIN silver_produtos USING (id_produto)
QUALIFY data_coleta = max(data_coleta) OVER (PARTITION BY id_produto, nome_concorrente)
    AND preco_concorrente < preco_atual
