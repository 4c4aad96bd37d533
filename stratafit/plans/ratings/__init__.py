"""Jobs that load and prepare movie ratings, and fit, compare and apply rating models."""
