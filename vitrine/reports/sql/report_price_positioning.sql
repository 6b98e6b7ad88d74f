SELECT
    categoria, classificacao_preco,
    count(*) AS total_produtos,
    sum(receita_total)::DECIMAL(31, 2) AS receita_total
FROM gold_pricing_precos_competitividade
GROUP BY ALL
