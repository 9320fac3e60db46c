SELECT *, net_revenue * commission_rate AS commission
FROM (SELECT date_trunc('month', order_date)::DATE AS month, affiliate_id, count(*) AS orders,
             sum(ifnull(revenue, 0) - ifnull(refund_value, 0)) AS net_revenue, commission_rate
      FROM standing_orders
      LEFT JOIN stg_customer_refunds USING (order_id)
      LEFT JOIN stg_affiliates USING (affiliate_id)
      WHERE affiliate_id IS NOT NULL GROUP BY ALL)
