WITH cells AS (
    SELECT 'canal_venda' AS column_name, canal_venda AS raw_value FROM vendas
    UNION ALL SELECT 'nome_concorrente', nome_concorrente FROM preco_competidores
    UNION ALL SELECT column_name, raw_value FROM clientes
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (nome_cliente, estado, pais))
    UNION ALL SELECT column_name, raw_value FROM produtos
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (nome_produto, categoria, marca))
),
counted AS (SELECT *, trim(raw_value, ' ') AS cell, count(*) AS n_records FROM cells GROUP BY ALL),
cleaned AS (
    SELECT
        column_name, raw_value,
        CASE
            WHEN ifnull(cell, '') = '' THEN 'NAO_INFORMADO'
            WHEN column_name IN ('nome_cliente', 'nome_produto') THEN cell
            WHEN column_name IN ('estado', 'categoria', 'marca') THEN upper(cell)
            WHEN column_name = 'canal_venda' THEN lower(cell).replace(' ', '_')
            ELSE regexp_extract_all(cell, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+')
                .list_transform(lambda word: upper(word[1]) || lower(word[2:]))
                .array_to_string('')
        END AS cleaned_value,
        n_records
    FROM counted
)
SELECT * FROM cleaned WHERE cleaned_value <> raw_value OR raw_value IS NULL
