"""DataFrame-to-DataFrame operators over many keyed series."""
