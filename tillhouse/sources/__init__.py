"""Readers and writers for CSV deliveries, date-partitioned Parquet snapshots, the warehouse and JDBC."""
