"""Employee, product, buyer and time-based analyses beyond the standard reports."""
