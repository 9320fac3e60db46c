SELECT unnest([1, 2, 3]) AS step, unnest(['Sessoes', 'Adicoes ao carrinho', 'Compra']) AS stage,
       coalesce(unnest([sum(sessions), sum(cart_sessions), sum(purchasing_sessions)]), 0)::BIGINT AS volume
FROM period_traffic
