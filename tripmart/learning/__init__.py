"""Models trained on trip data. Training runs as aggregations, so it scales like the reports."""
