WITH days AS (
    SELECT DISTINCT
        id_produto, data_da_venda AS day, dense_rank() OVER (ORDER BY data_da_venda) AS number
    FROM silver_vendas
),
spells AS (
    SELECT
        *,
        max(number) OVER () AS newest,
        lead(number) OVER (PARTITION BY id_produto ORDER BY day) AS resumed,
        count(*) OVER (PARTITION BY id_produto) - 1 AS sold,
        min(number) OVER (PARTITION BY id_produto) AS launch,
        coalesce(resumed - 1, newest) - number AS silent,
        newest - launch AS watched
    FROM days
)
SELECT
    id_produto, day AS last_sale_date, silent::INT AS silent_days,
    silent * sold / (watched - silent) AS expected_selling_days,
    (sold + 1) * least((1 - silent / watched) ** sold, (1 - sold / watched) ** silent) AS chance,
    resumed IS NULL AS ongoing
FROM spells
WHERE sold > 0 AND chance <= 0.01
