SELECT canal_venda, count(*) AS n_records
FROM silver_vendas
WHERE canal_venda NOT IN ('ecommerce', 'loja_fisica', 'NAO_INFORMADO')
GROUP BY ALL
