WITH delivered AS (SELECT * FROM last_records WHERE stream = 'orders'),
loaded AS (
    SELECT *, 'kept' AS change FROM raw_orders WHERE orderid::VARCHAR NOT IN (SELECT record_key FROM delivered)
    UNION ALL
    SELECT r ->> 'orderId', r ->> 'clientId', r ->> 'creationDate', r ->> 'authorizedDate',
           try_cast(r ->> 'totalValue' AS DOUBLE), try_cast(r ->> 'shippingValue' AS DOUBLE),
           try_cast(r ->> 'taxValue' AS DOUBLE), r ->> 'coupon', r ->> 'paymentNames', r ->> 'status',
           r ->> 'statusDescription', try_cast(r ->> 'salesChannel' AS INT), r ->> 'affiliateId',
           r ->> 'refundedAt', try_cast(r ->> 'refundValue' AS DOUBLE), r ->> 'items',
           if(record_key IN (SELECT orderid::VARCHAR FROM raw_orders), 'replaced', 'inserted')
    FROM delivered
)
SELECT * EXCLUDE (change),
       coalesce(json_array_length(try_cast(items AS JSON)), 0)::INT AS item_count, change
FROM loaded
