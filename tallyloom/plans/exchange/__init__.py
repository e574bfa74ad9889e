"""Table import and export across file formats and databases."""
