"""DataFrame operators: global rank, exact sample, grouped counts."""
