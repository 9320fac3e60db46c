WITH bought AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM standing_orders),
member AS (
    SELECT segment_label AS segment, customer_id, min(month) AS cohort
    FROM customer_segments JOIN bought USING (customer_id) WHERE segment_label <> 'no_purchase' GROUP BY ALL
), later AS (
    SELECT *, (cohort + to_months(k::INT))::DATE AS month FROM (SELECT *, unnest(range(10)) AS k FROM member)
), cell AS (
    SELECT segment, k, count(*) AS customers,
           count(b.month) / nullif(count(*) FILTER (later.month <= (SELECT max(month) FROM bought)), 0) AS share
    FROM later LEFT JOIN bought b ON b.customer_id = later.customer_id AND b.month = later.month
    GROUP BY segment, k
)
SELECT segment, customers, m[1] AS m0, m[2] AS m1, m[3] AS m2, m[4] AS m3, m[5] AS m4, m[6] AS m5, m[7] AS m6,
       m[8] AS m7, m[9] AS m8, m[10] AS m9
FROM (SELECT segment, customers, list(share ORDER BY k) AS m FROM cell GROUP BY ALL)
