"""Reading raw exports and reading and writing the library's tables."""
