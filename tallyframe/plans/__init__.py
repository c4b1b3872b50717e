"""The analyses built from the operators: loans, sales (deal sheet) and tracks (songs)."""
