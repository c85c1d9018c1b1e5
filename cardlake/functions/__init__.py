"""Column expressions: parsing, cleaning, rounding and date parts.

Every function returns a Spark Column built from built-in functions, so it
runs inside whole-stage code generation with no Python in the data path.
"""
