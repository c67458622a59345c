"""Column expressions: deterministic arithmetic, rule tables, text cleaning and racing logic."""
