"""Column -> Column building blocks: text rules, JSON decoding and labels."""
