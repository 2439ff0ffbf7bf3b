"""Model training and inference on trip data."""
