SELECT
    produto_id, nome_produto, categoria, nosso_preco, preco_maximo_concorrentes,
    diferenca_percentual_vs_media, receita_total
FROM gold_pricing_precos_competitividade
WHERE nosso_preco > preco_maximo_concorrentes
