"""Full-table exports for downstream jobs and teams."""
