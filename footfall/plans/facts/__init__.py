"""Session, order and device fact tables, built from the full event log and used by most analyses."""
