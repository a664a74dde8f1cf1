"""DataFrame-to-DataFrame operators, independent of the complaint schema."""
