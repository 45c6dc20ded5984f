"""The eight standard management reports and their stricter variants."""
