"""DataFrame operators: columns, quality, aggregates, sorts, upserts, layout, snapshots."""
