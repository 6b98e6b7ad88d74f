SELECT
    produto_id, nosso_preco,
    preco_medio_concorrentes, preco_minimo_concorrentes, preco_maximo_concorrentes,
    total_concorrentes, classificacao_preco, receita_total, quantidade_total, previous_position
FROM grown_gold_pricing_precos_competitividade
LEFT JOIN (
    SELECT produto_id, classificacao_preco AS previous_position
    FROM gold_pricing_precos_competitividade
) USING (produto_id)
