SELECT md5(lower(nome_concorrente)) AS concorrente_key, nome_concorrente
FROM silver_preco_competidores
GROUP BY nome_concorrente
