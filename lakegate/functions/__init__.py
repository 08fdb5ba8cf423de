"""Column expressions: keys, tags, JSON records, rules and amounts."""
