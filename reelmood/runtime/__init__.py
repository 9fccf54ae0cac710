"""The session, its file systems and its scratch space."""
