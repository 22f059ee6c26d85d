"""Models trained on the data lake: forecasting, gap filling, clustering and fault detection."""
