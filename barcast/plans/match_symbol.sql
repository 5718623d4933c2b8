-- Documents of symbol 'zq9xk' matched ignoring case.
SELECT doc_id, symbol FROM forecast_docs WHERE lower(symbol) = lower('zq9xk')
