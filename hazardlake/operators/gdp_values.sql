SELECT country, year, value FROM gdp_rows
