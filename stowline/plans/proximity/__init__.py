"""Word proximity analysis for word lists and documents."""
