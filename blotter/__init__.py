"""blotter: police incident analytics on Apache Spark.

Loads the incident feeds of three cities (Austin written reports, Los Angeles
crime reports and San Diego dispatched calls), normalizes their names, dates
and codes, enriches the calls from lookup lists, checks keys and stacks all
three into one nine-column fact table for trend, seasonal and area analysis.

Everything is expressed with DataFrame and Spark SQL operators so Catalyst
can prune columns, push filters into the Parquet scans and pick join
strategies; the few model-fitting steps use Spark ML.
"""

__version__ = "0.1.0"
