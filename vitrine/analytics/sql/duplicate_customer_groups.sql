WITH RECURSIVE named AS (
    SELECT id_cliente, estado, lower(nome_cliente) AS name
    FROM silver_clientes
    WHERE 'NAO_INFORMADO' NOT IN (nome_cliente, estado)
),
-- Two names are within one edit if the same head and tail surround at most one character in each.
cuts AS (
    SELECT id_cliente, estado, name[:head] AS before_gap, name[head + gap + 1:] AS after_gap
    FROM (SELECT *, unnest(range(length(name) + 1)) AS head FROM named), range(2) AS gaps (gap)
),
links AS (
    SELECT DISTINCT one.id_cliente AS origin, other.id_cliente AS target
    FROM cuts AS one
    JOIN cuts AS other USING (estado, before_gap, after_gap)
),
reached (id_cliente, origin) AS (
    SELECT id_cliente, id_cliente FROM silver_clientes
    UNION SELECT id_cliente, target FROM reached JOIN links USING (origin)
)
SELECT id_cliente, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
