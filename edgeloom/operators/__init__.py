"""Graph operators: functions from a :class:`~edgeloom.graph.Graph` to a DataFrame."""
