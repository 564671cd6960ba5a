"""Column expressions for parsing and comparing raw trip fields."""
