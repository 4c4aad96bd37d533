"""Jobs that load spine measurements, profile them and fit, compare and apply classifiers."""
