"""Power meter readings: loading, reports, time series and models."""
