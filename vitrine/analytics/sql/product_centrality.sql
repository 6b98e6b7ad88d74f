WITH RECURSIVE edges AS (
    SELECT origin, target, shared / sum(shared) OVER (PARTITION BY origin) AS portion
    FROM shared_baskets
),
nodes AS (SELECT origin, count(*) AS neighbours, count(*) OVER () AS n FROM edges GROUP BY origin),
scores (step, origin, score, n) AS (
    SELECT 0, origin, 1 / n, n FROM nodes
    UNION ALL
    SELECT step + 1, target, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * portion), n
    FROM scores
    JOIN edges USING (origin)
    WHERE step < 20
    GROUP BY step, target, n
)
SELECT origin AS id_produto, neighbours, score FROM scores JOIN nodes USING (origin) WHERE step = 20
