"""Column functions: time parsing, numeric text, vectors and message JSON."""
