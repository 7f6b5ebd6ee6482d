"""Reusable DataFrame transformations.

Operators assume heavy data skew: one ad, user, display or attribute value may account for a third
of all rows. They pre-aggregate before shuffling, join with ``joins.lookup`` and sort with
``ordering``, so no single task has to hold all rows for a hot key.
"""
