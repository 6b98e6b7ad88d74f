WITH buyers AS (
    SELECT
        list_sort(list(DISTINCT data_da_venda)) AS days,
        max(max(data_da_venda)) OVER () AS newest
    FROM silver_vendas
    GROUP BY id_cliente
),
waits AS (
    SELECT (ifnull(days[2], newest) - days[1]) // 7 AS weeks, len(days) > 1 AS came_back FROM buyers
),
counts AS (
    SELECT week, count(*) AS waiting, count(*) FILTER (weeks = week AND came_back) AS returned
    FROM (SELECT DISTINCT weeks::INT AS week FROM waits)
    JOIN waits ON weeks >= week
    GROUP BY week
)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY week) AS returned_share FROM counts
