, totals AS (
    SELECT country, CAST(sum(num_instances) AS BIGINT) AS num_instances
    FROM filtered WHERE country IS NOT NULL GROUP BY country HAVING sum(num_instances) > 50
),
q AS (
    SELECT quantile_cont(num_instances, 0.25) AS q1, quantile_cont(num_instances, 0.5) AS med,
           quantile_cont(num_instances, 0.75) AS q3 FROM totals
),
w AS (
    SELECT min(CASE WHEN t.num_instances >= q.q1 - 1.5 * (q.q3 - q.q1) THEN t.num_instances END) AS lw,
           max(CASE WHEN t.num_instances <= q.q3 + 1.5 * (q.q3 - q.q1) THEN t.num_instances END) AS uw
    FROM totals t, q
)
SELECT t.country, t.num_instances, q.q1, q.med AS median, q.q3,
       CAST(w.lw AS DOUBLE) AS lower_whisker, CAST(w.uw AS DOUBLE) AS upper_whisker,
       (t.num_instances < q.q1 - 1.5 * (q.q3 - q.q1) OR t.num_instances > q.q3 + 1.5 * (q.q3 - q.q1)) AS is_outlier
FROM totals t, q, w
