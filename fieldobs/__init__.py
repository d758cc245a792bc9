"""fieldobs: harmonise and query shellfish-harvest water-quality monitoring data on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators and the jobs composed from them:

* ``sources``   read stored tables, agency CSV files by column position, ``.xlsx`` workbooks as cells,
                and fetch feature-service pages;
* ``functions`` column expressions: lenient number and date parsing, code decoding, projection;
* ``operators`` column steps, reshaping, header-named sheet records, wide views, spatial assignment,
                quality checks, id assignment, name resolution and table merges;
* ``plans``     end-to-end jobs (reports, state loaders, exports) that take a data folder;
* ``sinks``     CSV, KML, SQL-script and Parquet writers;
* ``streaming`` a restartable Structured Streaming loader for incoming samples.
"""

__version__ = "0.1.0"
