SELECT row_number() OVER (ORDER BY round(revenue, 2) DESC, affiliate)::INT AS position, *
FROM (SELECT ifnull(affiliate_name, 'Sem afiliado') AS affiliate, sum(line_amount) AS revenue
      FROM period_lines LEFT JOIN stg_affiliates USING (affiliate_id) WHERE affiliate_id <> '' GROUP BY ALL)
QUALIFY position <= 5
