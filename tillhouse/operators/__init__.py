"""Generic DataFrame operators, parameterised by column name and free of retail logic.

Each operator keeps its work distributed across the cluster even under heavy key skew.
"""
