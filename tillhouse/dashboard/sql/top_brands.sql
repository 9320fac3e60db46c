SELECT row_number() OVER (ORDER BY round(revenue, 2) DESC, brand)::INT AS position, *
FROM (SELECT brand, sum(line_amount) AS revenue FROM period_lines WHERE brand <> '' GROUP BY ALL)
QUALIFY position <= 10
