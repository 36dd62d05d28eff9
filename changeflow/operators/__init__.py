"""DataFrame -> DataFrame operators: normalization, routing, typed tables, repayment,
order-dependent work, log parsing, graphs and current-state tables."""
