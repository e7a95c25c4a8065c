SELECT product, most_common_hazard FROM (
    SELECT product_category AS product, hazard_category AS most_common_hazard,
           row_number() OVER (PARTITION BY product_category
                              ORDER BY count(*) DESC, hazard_category ASC) AS rn
    FROM filtered
    WHERE product_category IS NOT NULL AND hazard_category IS NOT NULL
    GROUP BY product_category, hazard_category
) t WHERE rn = 1
