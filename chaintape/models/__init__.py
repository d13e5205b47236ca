"""Models trained on historical data: forecasting, clustering and nearest-neighbour search."""
