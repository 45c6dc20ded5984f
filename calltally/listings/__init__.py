"""Filtered, sorted, ranked or formatted listings with one row per sale, employee or address."""
