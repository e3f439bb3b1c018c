"""Analytics beyond the weekly report: service level, workload, topics, customers and data ingestion."""
