"""Input schemas and readers, stored result tables and scratch space."""
