"""Reports on annotations, pages, sites and trends over time."""
