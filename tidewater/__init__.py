"""Build and query a star-schema data lake of traveller arrivals, article metadata
and city demographics on Spark.

The package is a set of DataFrame -> DataFrame functions:

* ``sources``    readers for the raw inputs (Parquet, CSV, SAS data files, the
                 code-label text) and for the lake itself;
* ``functions``  column expressions: strict casts, SAS day numbers, date parsing;
* ``operators``  generic building blocks: deterministic deduplication,
                 sequential identifiers, distributed prefix scans, size-checked
                 broadcast joins, approximate summaries, stratified sampling,
                 connected components;
* ``plans``      the nine dimensions, the notification fact, the lake build, the
                 quality checks and the analyses over them;
* ``streaming``  Structured Streaming versions of the arrival, news and fact loads.

Importing the package starts no Spark session and reads no configuration.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
