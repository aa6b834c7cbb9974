"""Shared logical plans: the record scope and the taxon-level aggregate."""
