WITH sold AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM fct_order_line
          WHERE product_id IS NOT NULL AND order_status_id <> 'Cancelado')
), pair AS (
    SELECT a.product_id, b.product_id AS similar_product_id, count(*) AS shared_orders,
           count(*) / sqrt(any_value(a.orders * b.orders)) AS similarity
    FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id, similar_product_id,
       row_number() OVER (PARTITION BY product_id
                          ORDER BY round(similarity, 9) DESC, shared_orders DESC, similar_product_id)::INT AS position,
       shared_orders, similarity
FROM pair QUALIFY position <= 10
