"""Column expressions: cricket scoring rules, strict parsers and warehouse keys."""
