-- uses: feature_lines
-- Ratios and growth per slice, client, product and quarter, at each of the three levels.
WITH members AS (
    SELECT *, 'client' AS level, [client] AS owner FROM feature_lines
    UNION ALL SELECT *, 'product', [product] FROM feature_lines
    UNION ALL SELECT *, 'client_product', [client, product] FROM feature_lines
),
exact AS (
    SELECT
        slice, level, owner, period,
        sum(amount) AS revenue, sum(if(production_code = 'Renewal', amount, 0)) AS renewal
    FROM members
    GROUP BY ALL
),
totals AS (
    SELECT
        *,
        if(abs(revenue) % 2 = 0.5, trunc(revenue), round(revenue))::DOUBLE AS units,
        if(abs(renewal) % 2 = 0.5, trunc(renewal), round(renewal))::DOUBLE AS renewed,
        lag(revenue) OVER (PARTITION BY slice, level, owner, period % 4 ORDER BY period) AS last_active
    FROM exact
),
compared AS (
    SELECT
        t.slice, t.level, t.owner, t.period,
        [
            t.renewed / nullif(y.units, 0) * 100,
            (t.units - q.units) / nullif(abs(q.units), 0) * 100 * 100,
            (t.units - y.units) / nullif(abs(y.units), 0) * 100 * 100
        ] AS scaled,
        [coalesce(if(abs(x) % 2 = 0.5, trunc(x), round(x)) / 100, 0) + 0.0 FOR x IN scaled] AS rounded,
        (t.revenue - t.last_active)::DOUBLE / nullif(t.last_active, 0)::DOUBLE * 100 AS growth
    FROM totals AS t
    LEFT JOIN totals AS y
        ON y.slice = t.slice AND y.level = t.level AND y.owner IS NOT DISTINCT FROM t.owner
        AND y.period = t.period - 4
    LEFT JOIN totals AS q
        ON q.slice = t.slice AND q.level = t.level AND q.owner IS NOT DISTINCT FROM t.owner
        AND q.period = t.period - 1 AND q.period // 4 = t.period // 4
),
limited AS (
    SELECT
        *,
        greatest(-20, least(20, rounded[1])) AS ratio,
        greatest(-200, least(200, rounded[2])) AS qq,
        greatest(-200, least(200, rounded[3])) AS yy
    FROM compared
)
SELECT
    target, m.slice, client, product, m.period, ledger_year, ledger_quarter,
    max(ratio) FILTER (m.level = 'client') AS renewal_revenue_ratio_client,
    max(ratio) FILTER (m.level = 'product') AS renewal_revenue_ratio_product,
    max(ratio) FILTER (m.level = 'client_product') AS renewal_revenue_ratio_client_product,
    max(qq) FILTER (m.level = 'client') AS qq_growth_rate_client,
    max(qq) FILTER (m.level = 'product') AS qq_growth_rate_product,
    max(qq) FILTER (m.level = 'client_product') AS qq_growth_rate_client_product,
    max(yy) FILTER (m.level = 'client') AS yy_growth_rate_client,
    max(yy) FILTER (m.level = 'product') AS yy_growth_rate_product,
    max(yy) FILTER (m.level = 'client_product') AS yy_growth_rate_client_product,
    max(growth) FILTER (m.level = 'client') AS client_growth,
    max(growth) FILTER (m.level = 'product') AS product_growth,
    max(growth) FILTER (m.level = 'client_product') AS client_product_growth
FROM members AS m
JOIN limited AS t
    ON m.slice = t.slice AND m.level = t.level AND m.owner IS NOT DISTINCT FROM t.owner AND m.period = t.period
GROUP BY ALL
