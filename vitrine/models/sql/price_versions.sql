WITH seen AS (
    SELECT
        id_produto::VARCHAR AS id_produto,
        regexp_extract_all(trim(nome_concorrente, ' '), '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+')
            .list_transform(lambda word: upper(word[1]) || lower(word[2:]))
            .array_to_string('') AS nome_concorrente,
        round(preco_concorrente, 2)::DECIMAL(10, 2) AS preco_concorrente,
        data_coleta,
        data_coleta::DATE AS data_da_coleta
    FROM preco_competidores
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    md5(concat_ws('|', id_produto, lower(nome_concorrente), data_da_coleta))
        AS preco_competidor_key,
    *
FROM seen
WHERE nome_concorrente <> '' AND preco_concorrente > 0
