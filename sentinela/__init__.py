"""sentinela: hospital laboratory analytics on Spark DataFrames.

The package works on tables of patients (``pacientes``), lab results
(``exames``), visit outcomes (``desfechos``), COVID-19 vaccinations and
strains, an access log (``logacesso``) and three raw feeds.  It classifies
free-text results, counts positive cases by age, exam and period, hashes and
verifies patient passwords across whole tables, applies change feeds with
constraint checks and an audit log, and runs the same logic as Structured
Streaming jobs.

Layout:

* ``sources``   declared schemas, table reads and snapshot writes
* ``functions`` column expressions: the result rules, periods, md5-crypt
* ``operators`` reusable table operators: constraints, table changes,
                ordered-state scans, audit rows, skew-safe joins
* ``plans``     the analyses and jobs built from them
* ``streaming`` the streaming jobs
* ``jobs``      one ``(spark, tables_dir)`` function per named query
"""

__version__ = "0.1.0"
