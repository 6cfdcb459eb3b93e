"""Revenue, route and demand reports. Each expects one row per trip, as returned by ``current_trips``.

Trips are aggregated first, so window functions and joins run on aggregates, not individual trips.
"""
