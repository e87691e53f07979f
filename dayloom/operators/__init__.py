"""DataFrame operators for pipeline logs, tables, routing, rates and objects."""
