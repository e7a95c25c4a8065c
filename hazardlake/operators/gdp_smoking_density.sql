, sm AS (
    SELECT t.year, g.country, g.value, avg(t.data_value) AS perc_smoke
    FROM tobacco_indicators t JOIN gdp_rows g ON g.country = t.country AND g.year = t.year
    WHERE t.indicator = 'Percentage of youth who currently smoke cigarettes'
    GROUP BY t.year, g.country, g.value
),
rows_in AS (SELECT * FROM sm WHERE value IS NOT NULL AND perc_smoke IS NOT NULL),
s AS (SELECT min(value) AS m, max(value) AS mx, count(*) AS k, sum(perc_smoke) AS total FROM rows_in),
p AS (
    SELECT m, total, CASE WHEN mx = m THEN 1.0 ELSE (mx - m) / 30.0 END AS w,
           CASE WHEN mx = m THEN 1 ELSE 30 END AS nb
    FROM s WHERE k > 0
),
binned AS (
    SELECT least(greatest(CAST(floor((r.value - p.m) / p.w) AS INTEGER), 0), p.nb - 1) AS bin, r.perc_smoke
    FROM rows_in r, p
),
grid AS (SELECT CAST(b.bin AS INTEGER) AS bin FROM p, range(0, 30) b(bin) WHERE b.bin < p.nb)
SELECT g.bin, p.m + g.bin * p.w AS bin_start, p.m + g.bin * p.w + p.w AS bin_end,
       CASE WHEN p.total <> 0
            THEN coalesce((SELECT sum(perc_smoke) FROM binned b WHERE b.bin = g.bin), 0) / (p.total * p.w) END AS density
FROM grid g, p
