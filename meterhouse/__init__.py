"""Usage-billing analytics on Apache Spark.

Daily CSV files are loaded into a Parquet warehouse, cleaned, validated and aggregated into marts.
Packages, from the lowest layer to the highest:

* ``functions``: column expressions for dates, amounts, text and the CSV format.
* ``operators``: general-purpose DataFrame algorithms that handle skewed keys.
* ``sources``: discovering, fetching, validating and reading the daily files.
* ``warehouse``: table storage with atomic multi-table commits.
* ``models``: the staging and intermediate views, the marts and their not-null rules.
* ``plans``: the jobs that load the warehouse and build the models.
* ``quality``, ``privacy``, ``analytics``, ``learning``: downstream jobs and reports.
* ``streaming``: streaming versions of the batch jobs.
"""

__version__ = "0.2.0"
