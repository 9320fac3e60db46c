SELECT step, medium, stages[step] AS source_stage, stages[step + 1] AS target_stage, volumes[step]::BIGINT AS volume
FROM (SELECT medium, unnest([1, 2, 3]) AS step,
             ['Sessoes no Site', medium, 'Adicionou ao Carrinho', 'Compra Concluida'] AS stages,
             [sum(sessions), sum(cart_sessions), sum(purchasing_sessions)] AS volumes
      FROM period_traffic GROUP BY medium)
