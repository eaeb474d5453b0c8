"""panelcast: mixed-frequency panel nowcasting and backtesting on Spark.

Every public operator is a plain function from DataFrame(s) to a DataFrame, keyed
by ``entity_id`` so that work partitions by entity and scales with the panel.
"""

__version__ = "0.1.0"
