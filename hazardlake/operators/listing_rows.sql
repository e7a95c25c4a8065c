-- Listing pages: reference links, listed dates and page markers per page.
WITH links AS (
    SELECT p.start_row,
           CAST(u.pos AS INTEGER) AS pos,
           u.href
    FROM listing_pages p,
         LATERAL (
            SELECT generate_subscripts(l, 1) AS pos, unnest(l) AS href
            FROM (SELECT list_filter(
                       list_transform(
                           regexp_extract_all(p.html, '(?i)\bhref\s*=\s*("[^"]*"|''[^'']*'')', 1),
                           lambda q: replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
                                  substr(q, 2, length(q) - 2),
                                  '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#39;', ''''),
                                  '&#x27;', ''''), '&#34;', '"'), '&#60;', '<'), '&#62;', '>'), '&#38;', '&'),
                                  '&#x26;', '&'), '&amp;', '&')),
                       lambda h: strpos(h, 'REFERENCE=') > 0) AS l) s
         ) u
),
refs AS (
    SELECT start_row, pos, substr(href, strpos(href, 'REFERENCE=') + 10) AS reference FROM links
),
nodes AS (
    SELECT p.start_row,
           regexp_replace(unnest(regexp_extract_all(p.html, '>([^<]*)<', 1)), '^\s+|\s+$', '', 'g') AS t
    FROM listing_pages p
),
dates AS (
    SELECT start_row, CAST(try_strptime(t, '%d/%m/%Y') AS DATE) AS listed_on
    FROM nodes WHERE regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                 AND try_strptime(t, '%d/%m/%Y') IS NOT NULL
),
markers AS (
    SELECT start_row,
           coalesce(list_sort(list(listed_on), 'DESC')[3], min(listed_on)) AS marker
    FROM dates GROUP BY start_row
),
stop AS (
    SELECT min(start_row) AS s FROM markers WHERE start_row >= 1 AND marker <= DATE '2020-01-01'
),
chosen AS (
    SELECT m.start_row, m.marker FROM markers m, stop
    WHERE m.start_row >= 1 AND m.marker <= DATE '2021-02-01' AND (stop.s IS NULL OR m.start_row <= stop.s)
),
to_fetch AS (
    SELECT DISTINCT upper(r.reference) AS reference FROM refs r WHERE r.start_row IN (SELECT start_row FROM chosen)
)
