"""Logistics analysis: shipping routes, delivery times and alternative sourcing."""
