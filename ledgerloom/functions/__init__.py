"""Column expressions: casts, money arithmetic, ids, loan formulas and text formatting."""
