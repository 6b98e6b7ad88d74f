SELECT DISTINCT ON (preco_competidor_key) *
FROM price_versions
ORDER BY preco_competidor_key, data_coleta DESC, nome_concorrente, preco_concorrente
