"""spotcast: Spark jobs for geotagged creature sightings and their daily weather.

The library reads raw sighting feeds, repairs and de-duplicates them, attaches the
day's weather through a same-day proximity join against a weather cache (falling
back to stored weather-service responses), and aggregates the result onto a
0.1-degree world grid.  Every job is a composition of DataFrame operators so that
Catalyst can push filters into the scans, prune columns and pick join strategies.
"""

from spotcast.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
