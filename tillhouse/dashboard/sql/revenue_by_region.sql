SELECT region, sum(line_amount) AS revenue FROM lines_with_region GROUP BY ALL
