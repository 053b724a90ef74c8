"""Reusable distributed operators: bounded dimension joins, as-of lookup, exact order statistics."""
