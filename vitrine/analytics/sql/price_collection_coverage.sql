WITH steps AS (
    SELECT
        *,
        data_da_coleta - lag(data_da_coleta)
            OVER (PARTITION BY id_produto, nome_concorrente ORDER BY data_da_coleta) AS step
    FROM silver_preco_competidores
)
SELECT
    id_produto, nome_concorrente,
    min(data_da_coleta) AS first_date,
    max(data_da_coleta) AS last_date,
    count(*) AS days_observed,
    count(*) / (last_date - first_date + 1) AS coverage,
    ifnull(max(step) - 1, 0)::INT AS longest_gap_days,
    (max(last_date) OVER () - last_date)::INT AS days_stale
FROM steps
GROUP BY id_produto, nome_concorrente
