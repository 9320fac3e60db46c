"""Column expressions that parse untrusted strings without raising errors."""
