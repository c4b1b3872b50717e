"""Column-level functions for parsing and normalising dirty values."""
