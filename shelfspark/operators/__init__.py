"""Domain-independent DataFrame operators.

Each handles data skew by pre-aggregating hot keys before the shuffle or by distributing their rows
across many tasks.
"""
