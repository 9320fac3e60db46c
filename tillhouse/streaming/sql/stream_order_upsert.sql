SELECT orderid, clientid, authorizeddate, statusdescription, totalvalue, refundedat, refundvalue,
       max(page_id) AS source_page_id, count(page_id) AS records_seen
FROM el_orders LEFT JOIN (SELECT * FROM page_records WHERE stream = 'orders') ON record_key = orderid
GROUP BY ALL
