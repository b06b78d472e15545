"""Merchant payments: cleaning, publishing, incremental loads, profiling and reports."""
