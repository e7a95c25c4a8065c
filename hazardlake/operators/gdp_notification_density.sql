, vs AS (
    SELECT g.country, g.value, g.year, count(DISTINCT r.reference) AS num_instances
    FROM reporters r JOIN gdp_rows g ON g.country = r.country AND g.year = r.year
    GROUP BY g.country, g.value, g.year
),
rows_in AS (
    SELECT * FROM vs
    WHERE year > (SELECT min(year) FROM vs) AND year <= (SELECT max(year) FROM vs) AND value IS NOT NULL
),
s AS (SELECT min(value) AS m, max(value) AS mx, count(*) AS k FROM rows_in),
p AS (
    SELECT m, CASE WHEN mx = m THEN 1.0 ELSE (mx - m) / 30.0 END AS w,
           CASE WHEN mx = m THEN 1 ELSE 30 END AS nb
    FROM s WHERE k > 0
),
binned AS (
    SELECT least(greatest(CAST(floor((r.value - p.m) / p.w) AS INTEGER), 0), p.nb - 1) AS bin,
           r.num_instances
    FROM rows_in r, p
),
grid AS (SELECT CAST(b.bin AS INTEGER) AS bin FROM p, range(0, 30) b(bin) WHERE b.bin < p.nb)
SELECT g.bin, p.m + g.bin * p.w AS bin_start, p.m + g.bin * p.w + p.w AS bin_end,
       coalesce((SELECT sum(num_instances) FROM binned b WHERE b.bin = g.bin), 0) / p.w AS density
FROM grid g, p
