SELECT
    data,
    year(data)::INT AS ano,
    month(data)::INT AS mes,
    day(data)::INT AS dia,
    dayofweek(data)::INT AS dia_semana,
    ['Domingo', 'Segunda', 'Terca', 'Quarta', 'Quinta', 'Sexta', 'Sabado'][dia_semana + 1]
        AS dia_semana_nome,
    quarter(data)::INT AS trimestre,
    monthname(data) AS nome_mes,
    weekofyear(data)::INT AS numero_semana,
    isodow(data) > 5 AS is_fim_de_semana,
    dia = 1 AS is_primeiro_dia_mes
FROM (
    SELECT data_da_venda FROM silver_vendas
    UNION SELECT data_da_coleta FROM silver_preco_competidores
) AS seen (data)
