"""featurelab: loan-acceptance and anti-laundering analytics on Spark DataFrames.

Sub-packages:

* ``sources``   – readers and writers for the bank's tables, stored web pages and images.
* ``functions`` – column expressions (day-first dates, Spanish month names, text
  normalisation, statistical distribution tails, map projection).
* ``operators`` – DataFrame -> DataFrame building blocks (cleaning, point-in-time
  history joins, profiling, statistical tests, feature selection, preprocessing,
  models, evaluation, fuzzy matching, imagery).
* ``plans``     – the jobs a data team runs, each reading whole tables from a folder.
* ``streaming`` – incremental jobs that keep stored tables current.
"""

__version__ = "0.1.0"
