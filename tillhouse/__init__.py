"""Tillhouse: a point-of-sale data warehouse built on PySpark.

Vendor feeds are repaired (``sources``), cleaned and modelled as a star schema (``models``),
validated (``quality``), published (``plans``, ``streaming``) and analysed (``reports``,
``learning``). ``functions`` and ``operators`` provide shared column expressions and DataFrame
transformations.
"""

__version__ = "0.1.0"
