"""Corporate financial risk models."""
