"""DataFrame operators of the hybrid analysis."""
