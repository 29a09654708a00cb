"""DataFrame-to-DataFrame models and reports: staging, traders, fills, candles,
positions, order books, metrics views and data-quality checks."""
