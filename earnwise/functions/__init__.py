"""Column expressions: number parsing, recoding of junk tokens and aliases, seeded key hashing."""
