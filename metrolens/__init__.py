"""metrolens: hourly metro ridership analytics on Spark.

Loads messy ridership exports, cleans and deduplicates them, rolls hours up
into time bands per station and day type, classifies stations as residential,
business or leisure, and produces the rankings, KPIs and map shortlists used
to place adverts. Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans the whole
pipeline and nothing passes through the driver.
"""

__version__ = "0.1.2"
