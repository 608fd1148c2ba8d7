"""Analytics that complement the collision search, implemented as DataFrame transformations.

Common parameters: `feed` is the typed, unfiltered feed with `unix_ts`; `search` is a `CollisionSearch`; `fixes` holds
at most one position per vessel and second.
"""
