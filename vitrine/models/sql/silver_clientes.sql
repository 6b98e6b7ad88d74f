SELECT DISTINCT ON (id_cliente) *
FROM customer_versions
ORDER BY id_cliente, data_cadastro DESC NULLS LAST, nome_cliente, estado, pais
