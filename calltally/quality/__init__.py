"""Data quality checks for records that the reports silently skip, drop, merge or double-count."""
