"""Models of callers and buyers. Predictive models train only on sales before a cutoff date."""
