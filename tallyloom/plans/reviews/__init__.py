"""Text analytics on customer reviews and documents."""
