"""DataFrame-to-DataFrame operators of the ridership pipeline."""
