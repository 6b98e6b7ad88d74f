WITH dated AS (
    SELECT DISTINCT ON (id_cliente, data_cadastro) *, [nome_cliente, estado, pais] AS described
    FROM customer_versions
    WHERE data_cadastro IS NOT NULL
    ORDER BY id_cliente, data_cadastro, described
),
starts AS (
    SELECT * FROM dated
    QUALIFY described IS DISTINCT FROM
        lag(described) OVER (PARTITION BY id_cliente ORDER BY data_cadastro)
)
SELECT
    id_cliente,
    (rank() OVER in_time)::INT AS version_number,
    nome_cliente, estado, pais,
    data_cadastro AS valid_from,
    lead(data_cadastro) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY id_cliente ORDER BY data_cadastro)
