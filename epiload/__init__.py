"""epiload: a Spark warehouse loader and analytics library for public-health feeds.

The library turns raw public-health feeds (case reports, death counts, policy
orders, survey estimates, ...) into a typed star-schema warehouse and answers
analytical questions over them.  Everything is expressed with the DataFrame API
so that Catalyst plans the work and it scales out with the cluster.

Sub-packages:

* ``functions``  - column-level helpers: missing tokens, date, number and text parsing.
* ``sources``    - readers for raw tables, landed CSV files and the dataset catalog.
* ``operators``  - dimensions, key lookups, integrity checks and the audited warehouse store.
* ``plans``      - feed specifications, feed loads and the analytical queries.
* ``streaming``  - Structured Streaming jobs over arriving records and deliveries.
"""

__version__ = "0.1.0"
