"""Continuously maintained tables: streaming merges of price and statement pulls, resumable
ingestion and incremental panel refresh.

All of them rely on one property of the current-row rule: the current value
of a key is the maximum of its rows under a total order (pulled_at, then
pull_id, then value with null lowest). A maximum is commutative,
associative and idempotent, so batches may arrive in any order, late
history needs no cut-off, and a replayed batch changes nothing.
"""
