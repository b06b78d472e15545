"""The session, size limits, the file system and scratch space."""
