"""Domain-agnostic DataFrame operators.

Each operator tolerates skew: work stays distributed when a hot key, or a group of exact duplicates,
accounts for a large share of the rows. When passing several keys, list the highest-cardinality one
first: Spark's sort uses a cheap prefix comparison on the first key and compares full rows only on ties.
"""
