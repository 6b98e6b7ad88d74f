WITH numbered AS (
    SELECT
        *,
        rank() OVER (PARTITION BY id_produto, nome_concorrente ORDER BY data_da_coleta)
        - rank() OVER (
            PARTITION BY id_produto, nome_concorrente, preco_concorrente ORDER BY data_da_coleta
        ) AS run
    FROM silver_preco_competidores
),
periods AS (
    SELECT
        id_produto, nome_concorrente,
        min(data_da_coleta) AS first_date, max(data_da_coleta) AS last_date,
        preco_concorrente, count(*) AS observations
    FROM numbered
    GROUP BY id_produto, nome_concorrente, preco_concorrente, run
)
SELECT
    *,
    (100 * (preco_concorrente - lag(preco_concorrente) OVER in_time))::DOUBLE
        / (lag(preco_concorrente) OVER in_time)::DOUBLE AS change_pct
FROM periods
WINDOW in_time AS (PARTITION BY id_produto, nome_concorrente ORDER BY first_date)
