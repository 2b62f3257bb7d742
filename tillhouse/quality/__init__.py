"""Data quality checks for raw deliveries, rejected records and warehouse integrity."""
