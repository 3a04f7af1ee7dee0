"""DataFrame operators: joins, aggregates, statistics and models, each data-size independent."""
