"""Fixed species groups and lookup sentinels of the project."""

from __future__ import annotations

# Species ids of the fire group, drawn on the temperature map.
FIRE_GROUP = (4, 5, 6, 37, 38, 58, 59, 77, 78, 105, 126, 136)

# Species ids of the water group, the second group the project defines.
WATER_GROUP = (7, 8, 9, 54, 55, 60, 61, 62, 72, 73, 79, 80, 86, 87, 90, 91, 98, 99,
               116, 117, 118, 119, 120, 121, 129, 130, 131, 134)

SPECIES_GROUPS = {"fire": FIRE_GROUP, "water": WATER_GROUP}

# Name given to an id the species table does not know, and id given to a name it does not know.
UNKNOWN_NAME = "Not found!!!"
UNKNOWN_ID = -1

# Species followed by the resumable enrichment job.
CHOSEN_SPECIES = (16, 7, 25)
