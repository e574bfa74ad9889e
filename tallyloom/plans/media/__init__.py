"""Image and geospatial processing."""
