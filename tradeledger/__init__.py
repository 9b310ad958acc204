"""tradeledger: dual-track (physical and customs-declared) inventory analytics on Spark.

Operators are pure ``DataFrame -> DataFrame`` functions over the document tables of an
import/export business: sales and purchase documents, delivery notes and their submit and
cancel events, invoices, shipments, customs gaps and declarations, and cost adjustments.
Jobs in :mod:`tradeledger.plans` read a folder of tables, run the operators and write
their results; :mod:`tradeledger.streaming` keeps stock and costs current from streams.
"""

__version__ = "0.1.0"
