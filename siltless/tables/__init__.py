"""Table storage: publishing tables for SQL queries, partition upserts and versioned merges."""
