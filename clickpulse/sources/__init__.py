"""Table, text and topic sources, and the table sinks."""
