WITH counts AS (
    SELECT table_name, column_name, class, sum(earlier) AS n_before, sum(later) AS n_after
    FROM (
        SELECT *, n AS earlier, -n AS later FROM watched_classes
        UNION ALL SELECT *, 0, n FROM grown_watched_classes
    )
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        n_before / sum(n_before) OVER (PARTITION BY column_name) AS share_before,
        n_after / sum(n_after) OVER (PARTITION BY column_name) AS share_after
    FROM counts
)
SELECT DISTINCT ON (column_name)
    table_name, column_name,
    sum(abs(share_after - share_before)) OVER (PARTITION BY column_name) / 2 AS distance,
    class AS most_moved, share_before, share_after
FROM shares
ORDER BY column_name, abs(share_after - share_before) DESC, class NULLS FIRST
