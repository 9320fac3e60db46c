SELECT saleschannel AS channel_id, MAP {1: 'Site', 2: 'App', 4: 'Marketplace'}[saleschannel] AS channel_name
FROM raw_orders GROUP BY ALL
