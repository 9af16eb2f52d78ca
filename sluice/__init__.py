"""sluice: batch data pipelines written on Spark's DataFrame and SQL APIs.

The package rebuilds six families of data jobs as Spark plans:

* ``plans.monthly``    – monthly rainfall and disease cases per state.
* ``plans.social``     – a bronze/silver/gold lake of search-API pages.
* ``plans.registry``   – load, profile, clean and summarise a company registry.
* ``plans.sales``      – reproducible generation and loading of sales tables.
* ``plans.listings``   – listing pages turned into a table of cards.
* ``plans.operations`` – log filtering, word counts, host alerts and process reports.
* ``plans.catalog``    – table maintenance: create, insert, update, snapshot, restore.

Column helpers live in ``functions``, reusable DataFrame steps in ``operators``,
readers in ``sources``, writers in ``sinks`` and continuous jobs in ``streaming``.
Every function takes its paths and parameters as arguments.
"""

__version__ = "0.1.0"
