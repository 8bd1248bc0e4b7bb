"""DataFrame operators: repeats, fills, encodings, statistics, scaling, rows, reports and joins."""
