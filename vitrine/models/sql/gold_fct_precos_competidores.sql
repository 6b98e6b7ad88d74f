SELECT
    md5(concat_ws('|', id_produto, concorrente_key, data_da_coleta)) AS preco_competidor_key,
    id_produto, concorrente_key, data_da_coleta, preco_concorrente
FROM silver_preco_competidores
JOIN gold_dim_concorrentes USING (nome_concorrente)
