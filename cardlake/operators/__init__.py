"""Table-level operators: changes, data-quality checks, numbering, sketches and graph grouping."""
