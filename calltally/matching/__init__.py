"""Entity resolution: cluster company name variants, link duplicate employee ids and group callers by account."""
