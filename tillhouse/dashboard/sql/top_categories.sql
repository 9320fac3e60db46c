SELECT row_number() OVER (ORDER BY round(revenue, 2) DESC, category)::INT AS position, *
FROM (SELECT category, sum(line_amount) AS revenue FROM period_lines WHERE category <> '' GROUP BY ALL)
QUALIFY position <= 10
