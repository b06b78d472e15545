"""The company dimension: incremental sync, history, ownership and joins to payments."""
