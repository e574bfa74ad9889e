"""Signal processing on daily solar plant readings."""
