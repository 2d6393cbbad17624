"""Generic DataFrame-to-DataFrame transformations with no lending-specific logic."""
