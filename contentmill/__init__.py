"""contentmill: migrate a legacy blogging-platform database into clean tables with Spark.

The package is organised the way the work flows:

* ``sources``   -- reading the raw tables with explicit schemas, and writing / publishing targets.
* ``functions`` -- column expressions: loose number coercion, status recoding, URL rewriting,
  epoch dates, PHP-serialized payload decoding and password hashing.
* ``operators`` -- DataFrame-to-DataFrame building blocks: attribute pivots, dimension
  extraction, dense surrogate keys, foreign-key remapping and data-quality checks.
* ``plans``     -- the migration jobs composed from those blocks, plus audits and
  navigation views over their results.
* ``streaming`` -- the sign-up validation rules applied to a stream of requests.
"""

__version__ = "0.1.0"
