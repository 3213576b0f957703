"""wxarchive: Spark jobs over archives of daily weather-station observations.

Load yearly observation files and fixed-width station metadata into typed DataFrames, build an
enriched station catalog, count stations by country, state and network, check the archive for
orphaned, unpaired, duplicate and late readings, measure station distances, and export
temperature series and rainfall means by country and year.
"""

__version__ = "0.1.0"
