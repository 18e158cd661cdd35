"""Column expressions used by the operators and table builders."""
