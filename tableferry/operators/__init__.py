"""Load, merge and audit operators that work with any source and warehouse."""
