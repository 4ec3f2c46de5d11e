"""Column expressions: parsing, exact arithmetic and the cost formula."""
