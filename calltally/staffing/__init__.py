"""Employee department history and monthly staff flows."""
