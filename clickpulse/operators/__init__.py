"""DataFrame-to-DataFrame operators: parsing, windows, ranking, visitors, quality, sketches."""
