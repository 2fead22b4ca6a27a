"""Column helpers: JSON casts, exact rounding and time conversions."""
