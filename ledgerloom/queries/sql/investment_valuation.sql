SELECT investment_id, symbol, value::DOUBLE AS market_value, (value - current_value)::DOUBLE AS restatement
FROM (SELECT *, round(quantity::DECIMAL(38, 2) * current_price, 2) AS value FROM stgInvestments)
