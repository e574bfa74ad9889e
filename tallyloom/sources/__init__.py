"""Readers and writers for input tables, file formats, SQL databases, GeoJSON and the shared workspace directory."""
