"""Column expressions for arithmetic, dates, deterministic random numbers and order business logic."""
