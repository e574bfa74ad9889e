"""Feature engineering, spatial clustering and synthetic data for the power grid's customer register."""
