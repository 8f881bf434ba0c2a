"""Read raw source data and publish tables, views and exports."""
