"""Column expressions: tag grammars, UTC timestamp arithmetic and rounding rules."""
