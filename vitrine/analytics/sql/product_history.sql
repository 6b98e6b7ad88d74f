WITH dated AS (
    SELECT DISTINCT ON (id_produto, data_criacao)
        *, [nome_produto, categoria, marca, ifnull(preco_atual::VARCHAR, '')] AS described
    FROM product_versions
    WHERE data_criacao IS NOT NULL
    ORDER BY id_produto, data_criacao, nome_produto, categoria, marca, preco_atual
),
starts AS (
    SELECT * FROM dated
    QUALIFY described IS DISTINCT FROM
        lag(described) OVER (PARTITION BY id_produto ORDER BY data_criacao)
)
SELECT
    id_produto,
    (rank() OVER in_time)::INT AS version_number,
    nome_produto, categoria, marca, preco_atual,
    data_criacao AS valid_from,
    lead(data_criacao) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY id_produto ORDER BY data_criacao)
